WITH classified AS (
    SELECT folder, file_name,
        CASE WHEN file_name = 'vote_history.txt' THEN 15 WHEN file_name = 'voter_roster.txt' THEN 67
            WHEN file_name GLOB 'voter_stats_*.txt' THEN 12 END AS expected_fields,
        CASE WHEN size = 0 THEN 'empty' WHEN size > 10000000 THEN 'oversize' WHEN fields IS NULL THEN 'undecodable'
            WHEN len(fields) < expected_fields THEN 'short' WHEN len(fields) > expected_fields THEN 'wide'
            ELSE 'good' END AS kind
    FROM delivered_lines
)
SELECT folder, file_name, expected_fields, count(*) AS line_count,
    count(*) FILTER (kind = 'empty') AS empty_lines, count(*) FILTER (kind = 'oversize') AS oversize_lines,
    count(*) FILTER (kind = 'undecodable') AS undecodable_lines, count(*) FILTER (kind = 'short') AS short_lines,
    count(*) FILTER (kind = 'wide') AS wide_lines, count(*) FILTER (kind = 'good') AS good_lines
FROM classified
WHERE expected_fields IS NOT NULL
GROUP BY ALL
