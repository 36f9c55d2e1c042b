WITH choosable AS (
    -- The empty string stands for any code that a filter cannot choose.
    SELECT election_date, county_desc, registered_count AS registered, voted_count AS votes,
        regexp_replace(coalesce(COLUMNS('party_cd|_code|age_group'), ''), '^( .*|.* |All)$', '')
    FROM county_buckets
), sums AS (
    SELECT election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
        sum(registered)::BIGINT AS registered_count, sum(votes)::BIGINT AS voted_count
    FROM choosable
    GROUP BY election_date, county_desc, CUBE (party_cd, race_code, ethnic_code, sex_code, age_group)
)
SELECT election_date, county_desc, coalesce(COLUMNS('party_cd|_code|age_group'), 'All'), registered_count, voted_count,
    CASE WHEN registered_count <> 0 THEN least(1, greatest(0, voted_count / registered_count)) END AS turnout
FROM sums
WHERE COLUMNS('party_cd|_code|age_group') IS DISTINCT FROM ''
