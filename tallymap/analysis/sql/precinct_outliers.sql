-- With a minimum of 20 registered and a threshold of 3.5.
WITH centred AS (
    SELECT election_date, county_desc, precinct_abbrv, turnout_rate,
        median(turnout_rate) OVER (PARTITION BY election_date) AS median_rate
    FROM precinct_turnout
    WHERE registered_count >= 20 AND county_desc IS NOT NULL AND precinct_abbrv IS NOT NULL
), scored AS (
    SELECT *, 0.6745 * (turnout_rate - median_rate)
        / nullif(median(abs(turnout_rate - median_rate)) OVER (PARTITION BY election_date), 0) AS score
    FROM centred
)
SELECT *, coalesce(abs(score) > 3.5, false) AS is_outlier
FROM scored
