WITH sums AS (
    SELECT election_date, dimension, group_value,
        sum(registered_count)::BIGINT AS registered_count, sum(voted_count)::BIGINT AS voted_count
    FROM turnout_buckets
    UNPIVOT INCLUDE NULLS (group_value FOR dimension IN (party_cd, race_code, ethnic_code, sex_code, age_group))
    GROUP BY ALL
), totals AS (
    SELECT election_date, sum(registered_count) AS registered, sum(voted_count) AS votes
    FROM turnout_buckets GROUP BY ALL
)
SELECT sums.*, CASE WHEN registered > 0 THEN registered_count / registered END AS registered_share,
    CASE WHEN votes > 0 THEN voted_count / votes END AS voted_share,
    CASE WHEN registered_share > 0 THEN voted_share / registered_share END AS representation
FROM sums
JOIN totals USING (election_date)
