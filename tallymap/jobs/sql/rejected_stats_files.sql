SELECT DISTINCT folder, file_name
FROM delivered_lines
WHERE regexp_full_match(file_name, 'voter_stats_\d{8}\.txt') AND size > 0 AND len(fields) IS DISTINCT FROM 12
