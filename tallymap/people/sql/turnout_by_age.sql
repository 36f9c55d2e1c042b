SELECT election_date, sex_code, CASE WHEN years_old BETWEEN 18 AND 115 THEN years_old END::INTEGER AS age,
    count(*) AS registered_count, count(*) FILTER (voted) AS voted_count, avg(voted::INTEGER) AS turnout
FROM (SELECT *, election_date[1:4]::INTEGER - born AS years_old FROM eligible_rows)
GROUP BY ALL
