-- Every roster row, cleaned.
SELECT
    replace(trim(COLUMNS(* EXCLUDE (county_desc)), ' '), '"', ''),
    upper(replace(trim(county_desc, ' '), '"', '')) AS county_desc
FROM voter_roster
