-- Turnout as known on 2025-11-10, except for the election of 2025-11-04, which has all its records.
WITH known AS (
    SELECT election_date, ncid
    FROM clean_history
    JOIN listed_elections USING (election_lbl)
    WHERE loaded_at < TIMESTAMP '2025-11-10' OR election_date = '2025-11-04'
), counted AS (
    SELECT election_date, reg_county_desc AS county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
        count(*) AS votes
    FROM enriched_voters
    SEMI JOIN known USING (election_date, ncid)
    GROUP BY ALL
)
SELECT * EXCLUDE (votes), coalesce(votes, 0) AS voted_count, voted_count / nullif(registered_count, 0) AS turnout_rate
FROM registered_by_bucket
NATURAL LEFT JOIN counted
