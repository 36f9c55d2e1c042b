SELECT *, CASE WHEN registered_count > 0 THEN voted_count / registered_count END AS turnout
FROM (
    SELECT election_date, county_desc,
        sum(registered_count)::BIGINT AS registered_count, sum(voted_count)::BIGINT AS voted_count
    FROM county_buckets
    GROUP BY ALL
)
