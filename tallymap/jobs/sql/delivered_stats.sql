SELECT folder, file_name, upper(fields[1]) AS county_desc, fields[2] AS election_date_raw, fields[3] AS stats_type,
    fields[4] AS precinct_abbrv, fields[5] AS vtd_abbrv, fields[6] AS party_cd, fields[7] AS race_code,
    fields[8] AS ethnic_code, fields[9] AS sex_code, fields[10] AS age_group,
    try_cast(fields[11] AS BIGINT) AS total_voters, fields[12] AS update_date_raw
FROM delivered_lines
ANTI JOIN rejected_stats_files USING (folder, file_name)
WHERE regexp_full_match(file_name, 'voter_stats_\d{8}\.txt')
    AND regexp_full_match(fields[11], ' *[+-]?\d+ *') AND total_voters IS NOT NULL
