SELECT election_day::VARCHAR AS election_date, election_desc, count(*) AS record_count,
    count(DISTINCT county_desc) FILTER (trim(county_desc, ' ') <> '') AS county_count
FROM clean_history
WHERE election_day IS NOT NULL
GROUP BY ALL
