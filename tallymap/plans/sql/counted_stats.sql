-- The statistics rows that make up denominators.
SELECT e.election_date, s.*
FROM clean_stats AS s
JOIN listed_elections AS e ON e.file_name = s.file_name AND e.election_lbl = s.election_date_raw
WHERE lower(s.stats_type) = 'voter' AND s.head_count IS NOT NULL
