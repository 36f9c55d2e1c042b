SELECT ncid, county_desc, party_cd, race_code, ethnic_code, sex_code, birth_year, change_id
FROM last_changes
WHERE change_type <> 'remove'
UNION ALL
SELECT ncid, county_desc, party_cd, race_code, ethnic_code, sex_code, birth_year, NULL
FROM registrations
ANTI JOIN last_changes USING (ncid)
