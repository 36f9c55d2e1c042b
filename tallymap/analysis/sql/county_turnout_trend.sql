SELECT *, lag(election_date) OVER earlier AS previous_election, turnout - lag(turnout) OVER earlier AS turnout_change,
    CASE WHEN sum(registered_count) OVER recent > 0
        THEN sum(voted_count) OVER recent / sum(registered_count) OVER recent END AS running_turnout
FROM county_totals
WINDOW earlier AS (PARTITION BY county_desc ORDER BY election_date),
    recent AS (PARTITION BY county_desc ORDER BY election_date ROWS 2 PRECEDING)
