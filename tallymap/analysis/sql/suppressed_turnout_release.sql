-- With a minimum of 10 registered.
WITH pools AS (
    SELECT election_date, county_desc, sum(registered_count)::BIGINT AS registered_count,
        sum(voted_count)::BIGINT AS voted_count
    FROM turnout_buckets
    WHERE registered_count < 10
    GROUP BY ALL
), released AS (
    SELECT 'bucket' AS release_level, * EXCLUDE (turnout_rate) FROM turnout_buckets WHERE registered_count >= 10
    UNION ALL BY NAME
    SELECT 'county_rest' AS release_level, * FROM pools WHERE registered_count >= 10
    UNION ALL BY NAME
    SELECT 'state_rest' AS release_level, election_date,
        sum(registered_count)::BIGINT AS registered_count, sum(voted_count)::BIGINT AS voted_count
    FROM pools
    WHERE registered_count < 10
    GROUP BY election_date
)
SELECT *, voted_count / nullif(registered_count, 0) AS turnout_rate
FROM released
