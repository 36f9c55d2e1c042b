SELECT row_number() OVER (ORDER BY spelling DESC)::INTEGER AS position, spelling AS election_lbl, count(*) AS row_count
FROM (SELECT trim(election_lbl, ' ') AS spelling FROM vote_history)
WHERE spelling <> ''
GROUP BY spelling
QUALIFY position <= 15
