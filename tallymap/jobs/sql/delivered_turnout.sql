WITH denominators AS (
    SELECT concat_ws('-', file_name[13:16], file_name[17:18], file_name[19:20]) AS election_date,
        election_date_raw AS election_lbl, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
        sum(total_voters)::BIGINT AS registered_count
    FROM delivered_stats
    ANTI JOIN rejected_stats_files USING (file_name)
    WHERE lower(stats_type) = 'voter'
        AND election_date_raw = concat_ws('/', file_name[17:18], file_name[19:20], file_name[13:16])
    GROUP BY ALL
), voters AS (
    SELECT *, CASE WHEN regexp_full_match(birth_year, ' *[+-]?\d+ *') THEN try_cast(birth_year AS INTEGER) END AS born
    FROM (SELECT DISTINCT election_lbl, ncid FROM delivered_history)
    JOIN delivered_roster USING (ncid)
), counted AS (
    SELECT election_lbl, reg_county_desc AS county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
        count(*) AS votes
    FROM voters
    JOIN age_bands ON age = least(66, greatest(17, try_cast(election_lbl[7:10] AS BIGINT) - born))
    GROUP BY ALL
)
SELECT * EXCLUDE (election_lbl, votes), coalesce(votes, 0) AS voted_count,
    voted_count / nullif(registered_count, 0) AS turnout_rate
FROM denominators
NATURAL LEFT JOIN counted
