SELECT election_date, ncid, voted_county_desc, county_desc AS reg_county_desc,
    party_cd, race_code, ethnic_code, sex_code, birth_year,
    CASE WHEN county_desc IS NOT NULL THEN age_group END AS age_group
FROM election_voters
LEFT JOIN registrations USING (ncid)
JOIN age_bands ON age = least(66, greatest(17, election_date[1:4]::INTEGER - born))
