SELECT election_date, count(*) AS voters
FROM distinct_votes
GROUP BY ALL
