-- Every voting record, cleaned; `usable` marks those whose id names a person.
SELECT *, coalesce(lower(trim(ncid, ' ')) NOT IN ('', 'ncid'), false) AS usable,
    CASE WHEN regexp_full_match(election_lbl, '\d\d/\d\d/\d{4}') AND election_lbl NOT LIKE '%/0000'
        THEN try_strptime(election_lbl, '%m/%d/%Y')::DATE END AS election_day
FROM (
    SELECT
        replace(trim(COLUMNS(* EXCLUDE (county_desc, loaded_at)), ' '), '"', ''),
        upper(replace(trim(county_desc, ' '), '"', '')) AS county_desc,
        loaded_at
    FROM vote_history
)
