WITH known AS (
    SELECT election_date, ncid
    FROM clean_history
    JOIN listed_elections USING (election_lbl)
    WHERE loaded_at < TIMESTAMP '2025-11-10'
), votes_then AS (
    SELECT election_date, reg_county_desc AS county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
        count(*) AS votes
    FROM enriched_voters
    SEMI JOIN known USING (election_date, ncid)
    GROUP BY ALL
), denominators AS (
    SELECT election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
        (sum(head_count) FILTER ((regexp_full_match(update_date_raw, '\d\d/\d\d/\d{4}')
            AND try_strptime(update_date_raw, '%m/%d/%Y') >= DATE '2025-11-10') IS NOT TRUE
        ))::BIGINT AS registered_before,
        sum(head_count)::BIGINT AS registered_after
    FROM counted_stats
    GROUP BY ALL
)
SELECT election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
    if(registered_before IS NULL, 'added', 'changed') AS revision,
    registered_before, registered_after, registered_after - coalesce(registered_before, 0) AS registered_change,
    if(registered_before IS NULL, NULL, coalesce(votes, 0)) AS voted_before, coalesce(voted_count, 0) AS voted_after,
    voted_after - coalesce(voted_before, 0) AS voted_change,
    voted_before / nullif(registered_before, 0) AS rate_before, voted_after / nullif(registered_after, 0) AS rate_after
FROM denominators
NATURAL LEFT JOIN votes_then
NATURAL LEFT JOIN voted_by_bucket
WHERE registered_before IS NULL OR registered_change <> 0 OR voted_change <> 0
