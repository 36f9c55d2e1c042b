-- Counties below 0.95 times the statewide rate.
WITH RECURSIVE low AS (
    SELECT * FROM county_totals
    WINDOW state AS (PARTITION BY election_date)
    QUALIFY sum(registered_count) OVER state > 0
        AND turnout < 0.95 * (sum(voted_count) OVER state / sum(registered_count) OVER state)
), reach AS (
    SELECT election_date, county_desc AS origin, county_desc, registered_count, voted_count FROM low
    UNION
    SELECT reach.election_date, origin, low.county_desc, low.registered_count, low.voted_count
    FROM reach
    JOIN county_neighbors AS border ON border.county_desc = reach.county_desc
    JOIN low ON low.county_desc = border.neighbor AND low.election_date = reach.election_date
)
SELECT election_date, origin AS county_desc, min(reach.county_desc) AS region_id, count(*) AS region_size,
    sum(voted_count) / sum(registered_count) AS region_turnout
FROM reach
GROUP BY election_date, origin
