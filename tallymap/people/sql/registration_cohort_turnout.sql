SELECT registered_on[1:4]::INTEGER AS cohort_year, election_date, count(*) AS registered_count,
    count(*) FILTER (voted) AS voted_count, count(*) FILTER (election_date = debut) AS first_time_count,
    avg(voted::INTEGER) AS turnout
FROM eligible_rows
LEFT JOIN (SELECT ncid, min(election_date) AS debut FROM distinct_votes GROUP BY ALL) USING (ncid)
GROUP BY ALL
