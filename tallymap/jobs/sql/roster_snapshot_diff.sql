WITH both_snapshots AS (
    SELECT false AS is_later, ncid, county_desc, party_cd, race_code, ethnic_code, sex_code, birth_year
    FROM registrations
    UNION ALL
    SELECT true, ncid, county_desc, party_cd, race_code, ethnic_code, sex_code, birth_year FROM merged_roster
), states AS (
    SELECT *, [county_desc, party_cd, race_code, ethnic_code, sex_code, birth_year] AS state
    FROM both_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY is_later, ncid ORDER BY county_desc, party_cd, race_code, ethnic_code, sex_code, birth_year) = 1
)
SELECT ncid,
    CASE WHEN old.state IS NULL THEN 'add' WHEN new.state IS NULL THEN 'remove' ELSE 'update' END AS change_type,
    new.county_desc, new.party_cd, new.race_code, new.ethnic_code, new.sex_code, new.birth_year,
    if(change_type = 'update', array_to_string([
        ['county_desc', 'party_cd', 'race_code', 'ethnic_code', 'sex_code', 'birth_year'][place]
        FOR place IN range(1, 7) IF old.state[place] IS DISTINCT FROM new.state[place]], ','), NULL) AS changed_fields
FROM (SELECT * FROM states WHERE NOT is_later) AS old
FULL JOIN (SELECT * FROM states WHERE is_later) AS new USING (ncid)
WHERE old.state IS DISTINCT FROM new.state
