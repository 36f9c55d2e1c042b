SELECT here.election_date, here.county_desc, here.turnout, count(there.county_desc) AS neighbor_count,
    CASE WHEN sum(there.registered_count) > 0
        THEN sum(there.voted_count) / sum(there.registered_count) END AS neighbor_turnout
FROM county_totals AS here
LEFT JOIN county_neighbors AS border ON border.county_desc = here.county_desc
LEFT JOIN county_totals AS there ON there.county_desc = border.neighbor AND there.election_date = here.election_date
GROUP BY ALL
