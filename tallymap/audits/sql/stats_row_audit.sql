SELECT file_name, CASE
    WHEN election_lbl IS NULL THEN 'unlisted_file'
    WHEN head_count IS NULL THEN 'bad_count'
    WHEN election_date_raw IS DISTINCT FROM election_lbl THEN 'other_date'
    WHEN lower(stats_type) IS DISTINCT FROM 'voter' THEN 'other_type'
    ELSE 'counted' END AS outcome,
    count(*) AS row_count,
    sum(coalesce(try_cast(regexp_extract(total_voters, '^ *([+-]?\d+)', 1) AS BIGINT), 0))::BIGINT AS lenient_total
FROM clean_stats
LEFT JOIN listed_elections USING (file_name)
GROUP BY ALL
