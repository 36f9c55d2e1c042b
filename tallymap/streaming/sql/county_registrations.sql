SELECT concat_ws('-', file_name[13:16], file_name[17:18], file_name[19:20]) AS election_date, county_desc,
    count(*) AS row_count, sum(head_count)::BIGINT AS registered_count
FROM clean_stats
WHERE regexp_full_match(file_name, 'voter_stats_\d{8}\.txt') AND lower(stats_type) = 'voter' AND head_count IS NOT NULL
    AND election_date_raw = concat_ws('/', file_name[17:18], file_name[19:20], file_name[13:16])
GROUP BY ALL
