SELECT election_date, ncid, count(*) AS record_count, count(DISTINCT county) AS county_count,
    string_agg(DISTINCT county, '|' ORDER BY county) AS counties
FROM (SELECT *, nullif(trim(county_desc, ' '), '') AS county FROM dated_records)
GROUP BY ALL
HAVING county_count > 1
