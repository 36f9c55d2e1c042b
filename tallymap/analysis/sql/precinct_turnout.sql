WITH first_records AS (
    SELECT election_date, county_desc, pct_label AS precinct_abbrv
    FROM clean_history
    JOIN listed_elections USING (election_lbl)
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY election_date, ncid ORDER BY county_desc, pct_label) = 1
), denominators AS (
    SELECT election_date, county_desc, precinct_abbrv, sum(head_count)::BIGINT AS registered_count
    FROM counted_stats GROUP BY ALL
)
SELECT denominators.*, coalesce(votes, 0) AS voted_count, voted_count / nullif(registered_count, 0) AS turnout_rate
FROM denominators
NATURAL LEFT JOIN (SELECT *, count(*) AS votes FROM first_records GROUP BY ALL)
