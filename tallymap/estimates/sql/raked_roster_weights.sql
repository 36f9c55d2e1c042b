-- After 10 sweeps, which are 30 steps over county, party and age group in turn.
WITH RECURSIVE cells AS (
    SELECT election_date, county_desc, party_cd, age_group, count(*) AS roster_count
    FROM registrations
    JOIN (SELECT DISTINCT election_date FROM registered_by_bucket) ON county_desc IS NOT NULL AND party_cd IS NOT NULL
    JOIN age_bands ON age = least(66, greatest(17, election_date[1:4]::INTEGER - born))
    GROUP BY ALL
), targets AS (
    SELECT election_date, margin, member, greatest(sum(registered_count), 0) AS target
    FROM (SELECT *, unnest([0, 1, 2]) AS margin, unnest([county_desc, party_cd, age_group]) AS member
        FROM registered_by_bucket)
    GROUP BY ALL
), raked AS (
    SELECT *, 1::DOUBLE AS weight, 0 AS step FROM cells
    UNION ALL
    SELECT election_date, county_desc, party_cd, age_group, roster_count,
        coalesce(weight * target / nullif(sum(weight * roster_count) OVER (PARTITION BY election_date, member), 0), 0),
        step + 1
    FROM (SELECT *, step % 3 AS margin, [county_desc, party_cd, age_group][step % 3 + 1] AS member
        FROM raked WHERE step < 30)
    LEFT JOIN targets USING (election_date, margin, member)
)
SELECT * EXCLUDE (step)
FROM raked
WHERE step = 30
