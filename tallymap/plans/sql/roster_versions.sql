WITH decisive AS (
    SELECT * FROM clean_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY ncid, changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY ncid ORDER BY changed_at) AS valid_to FROM decisive
)
SELECT ncid, row_number() OVER (PARTITION BY ncid ORDER BY changed_at)::INTEGER AS version_no, change_id,
    county_desc, party_cd, race_code, ethnic_code, sex_code, birth_year, changed_at AS valid_from, valid_to
FROM periods
WHERE change_type <> 'remove'
