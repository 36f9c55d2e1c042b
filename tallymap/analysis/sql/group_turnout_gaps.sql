WITH sums AS (
    SELECT election_date, county_desc, dimension, group_value,
        sum(registered_count)::BIGINT AS registered, sum(voted_count)::BIGINT AS votes
    FROM county_buckets UNPIVOT (group_value FOR dimension IN (party_cd, race_code, ethnic_code, sex_code, age_group))
    WHERE trim(group_value, ' ') <> ''
    GROUP BY ALL
), rated AS (
    SELECT sums.* RENAME (registered AS registered_count, votes AS voted_count),
        CASE WHEN registered > 0 THEN votes / registered END AS turnout,
        CASE WHEN c.registered_count > registered
            THEN (c.voted_count - votes) / (c.registered_count - registered) END AS rest_turnout
    FROM sums
    JOIN county_totals AS c USING (election_date, county_desc)
)
SELECT *, turnout - rest_turnout AS gap
FROM rated
