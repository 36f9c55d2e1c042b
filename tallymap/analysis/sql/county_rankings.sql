-- The 10 highest and lowest among counties with at least 10 registered.
WITH sums AS (
    SELECT election_date, party_cd, county_desc,
        sum(registered_count)::BIGINT AS registered_count, sum(voted_count)::BIGINT AS voted_count
    FROM county_buckets
    WHERE trim(party_cd, ' ') <> ''
    GROUP BY ALL
), rated AS (
    SELECT *, least(1, voted_count / registered_count) AS turnout FROM sums WHERE registered_count >= 10
), ranked AS (
    SELECT *, 'top' AS side,
        row_number() OVER (PARTITION BY election_date, party_cd ORDER BY turnout DESC, county_desc) AS place
    FROM rated
    UNION ALL
    SELECT *, 'bottom', row_number() OVER (PARTITION BY election_date, party_cd ORDER BY turnout, county_desc)
    FROM rated
)
SELECT election_date, party_cd, side, place::INTEGER AS position, county_desc, registered_count, voted_count, turnout
FROM ranked
WHERE place <= 10
