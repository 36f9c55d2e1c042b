SELECT election_date, district_type, district, count(*) AS registered_count, count(*) FILTER (voted) AS voted_count,
    avg(voted::INTEGER) AS turnout
FROM eligible_rows
UNPIVOT (district FOR district_type IN (congress_dist AS congress, senate_dist AS senate, house_dist AS house))
WHERE trim(district, ' ') <> ''
GROUP BY ALL
