WITH sorted AS (
    SELECT election_date, party_cd, race_code, ethnic_code, sex_code, age_group,
        count(turnout) AS rated_counties, list(turnout ORDER BY turnout) AS rates
    FROM slice_cube
    GROUP BY ALL
)
SELECT * EXCLUDE (rates),
    CASE WHEN rated_counties < 5 THEN 0 ELSE rates[floor(0.05 * (rated_counties - 1))::INTEGER + 1] END AS lo,
    CASE WHEN rated_counties < 5 THEN 1 ELSE rates[floor(0.95 * (rated_counties - 1))::INTEGER + 1] END AS hi
FROM sorted
