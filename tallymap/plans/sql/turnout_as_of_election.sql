WITH logged AS (
    SELECT v.election_date, c.*,
        CASE WHEN regexp_full_match(birth_year, ' *[+-]?\d+ *') THEN try_cast(birth_year AS INTEGER)::BIGINT END AS born
    FROM election_voters AS v
    JOIN clean_changes AS c ON c.ncid = v.ncid AND c.changed_at::DATE::VARCHAR <= v.election_date
    WHERE c.change_type <> 'remove'
    QUALIFY row_number() OVER (PARTITION BY v.election_date, v.ncid ORDER BY changed_at DESC, change_id DESC) = 1
), described AS (
    SELECT * FROM logged
    UNION ALL BY NAME
    SELECT * FROM election_voters ANTI JOIN logged USING (election_date, ncid) JOIN registrations USING (ncid)
), counted AS (
    SELECT election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group, count(*) AS votes
    FROM described
    JOIN age_bands ON age = least(66, greatest(17, election_date[1:4]::INTEGER - born))
    GROUP BY ALL
)
SELECT * EXCLUDE (votes), coalesce(votes, 0) AS voted_count, voted_count / nullif(registered_count, 0) AS turnout_rate
FROM registered_by_bucket
NATURAL LEFT JOIN counted
