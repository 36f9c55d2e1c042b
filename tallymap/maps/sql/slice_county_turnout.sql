-- For Democrats aged 26 to 40 in the newest election.
WITH sums AS (
    SELECT county_desc, coalesce(sum(registered_count), 0)::BIGINT AS registered,
        coalesce(sum(voted_count), 0)::BIGINT AS votes
    FROM county_buckets
    WHERE election_date = (SELECT max(election_date) FROM turnout_buckets) AND party_cd = 'DEM'
        AND age_group = 'Age 26 - 40'
    GROUP BY ROLLUP (county_desc)
)
SELECT county_desc, registered AS registered_count, votes AS voted_count, CASE
    WHEN registered = 0 THEN NULL
    WHEN county_desc IS NULL THEN votes / registered
    ELSE least(1, greatest(0, votes / registered)) END AS turnout
FROM sums
