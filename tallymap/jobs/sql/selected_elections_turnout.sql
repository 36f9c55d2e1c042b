-- The elections of 2024, or all elections if no file name starts that way.
SELECT *
FROM turnout_buckets
WHERE election_date LIKE '2024%' OR NOT EXISTS (SELECT * FROM stats_files WHERE file_name GLOB 'voter_stats_2024*.txt')
