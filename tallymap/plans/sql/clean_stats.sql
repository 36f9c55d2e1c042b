-- Every statistics row, cleaned; `head_count` is its count if that is an integer.
SELECT *, CASE WHEN regexp_full_match(total_voters, ' *[+-]?\d+ *')
    THEN try_cast(total_voters AS BIGINT) END AS head_count
FROM (
    SELECT
        replace(trim(COLUMNS(* EXCLUDE (county_desc, file_name)), ' '), '"', ''),
        upper(replace(trim(county_desc, ' '), '"', '')) AS county_desc,
        file_name
    FROM voter_stats
)
