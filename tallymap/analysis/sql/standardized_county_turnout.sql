WITH populated AS (
    SELECT *, sum(voted_count) OVER same_group / sum(registered_count) OVER same_group * registered_count AS expected
    FROM county_buckets
    WHERE registered_count > 0
    WINDOW same_group AS (PARTITION BY election_date, party_cd, race_code, ethnic_code, sex_code, age_group)
), sums AS (
    SELECT election_date, county_desc, sum(registered_count)::BIGINT AS registered_count,
        sum(voted_count)::BIGINT AS voted_count, sum(expected) AS expected_votes
    FROM populated
    GROUP BY ALL
)
SELECT *, voted_count / nullif(expected_votes, 0) AS standardized_ratio
FROM sums
