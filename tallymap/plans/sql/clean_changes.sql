-- Each roster change that names a person, once and cleaned.
SELECT DISTINCT *
FROM (
    SELECT
        change_id, changed_at, change_type,
        replace(trim(COLUMNS(* EXCLUDE (change_id, changed_at, change_type, county_desc)), ' '), '"', ''),
        upper(replace(trim(county_desc, ' '), '"', '')) AS county_desc
    FROM roster_changes
)
WHERE lower(trim(ncid, ' ')) NOT IN ('', 'ncid')
