-- For the election of 2025-11-04, whether or not its file is in the listing.
WITH denominators AS (
    SELECT '2025-11-04' AS election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
        sum(head_count)::BIGINT AS registered_count
    FROM clean_stats
    WHERE file_name = 'voter_stats_20251104.txt' AND election_date_raw = '11/04/2025'
        AND lower(stats_type) = 'voter' AND head_count IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT county_desc, party_cd, race_code, ethnic_code, sex_code, age_group, count(*) AS votes
    FROM registrations
    JOIN age_bands ON age = least(66, greatest(17, 2025 - born))
    WHERE ncid IN (SELECT ncid FROM clean_history WHERE election_lbl = '11/04/2025')
    GROUP BY ALL
)
SELECT * EXCLUDE (votes), coalesce(votes, 0) AS voted_count, voted_count / nullif(registered_count, 0) AS turnout_rate
FROM denominators
NATURAL LEFT JOIN counted
