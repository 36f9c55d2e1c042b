SELECT folder, fields[4] AS election_lbl, fields[11] AS ncid, upper(fields[2]) AS county_desc
FROM delivered_lines
WHERE file_name = 'vote_history.txt' AND size <= 10000000
    AND lower(trim(fields[11], ' ')) NOT IN ('', 'ncid')
    AND lower(trim(fields[4], ' ')) NOT IN ('', 'election_lbl')
