-- The elections that have a correctly named statistics file.
SELECT
    file_name,
    concat_ws('-', file_name[13:16], file_name[17:18], file_name[19:20]) AS election_date,
    concat_ws('/', file_name[17:18], file_name[19:20], file_name[13:16]) AS election_lbl,
    try_cast(file_name[13:16] AS INTEGER) AS election_year
FROM stats_files
WHERE regexp_full_match(file_name, 'voter_stats_\d{8}\.txt')
