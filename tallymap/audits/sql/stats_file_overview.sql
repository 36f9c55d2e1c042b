SELECT f.file_name, e.file_name IS NOT NULL AS recognized, e.election_date, e.election_lbl, e.election_year,
    (SELECT count(*) FROM voter_stats AS s WHERE s.file_name = f.file_name) AS stats_rows,
    CASE WHEN e.file_name IS NOT NULL
        THEN (SELECT count(*) FROM clean_history AS h WHERE h.election_lbl = e.election_lbl) END AS history_rows
FROM stats_files AS f
LEFT JOIN listed_elections AS e ON e.file_name = f.file_name
WHERE f.file_name GLOB 'voter_stats_*.txt'
