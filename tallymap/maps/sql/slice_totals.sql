WITH sums AS (
    SELECT election_date, party_cd, race_code, ethnic_code, sex_code, age_group,
        sum(registered_count)::BIGINT AS registered_count, sum(voted_count)::BIGINT AS voted_count
    FROM slice_cube
    GROUP BY ALL
), rated AS (
    SELECT *, voted_count / nullif(registered_count, 0) AS turnout, floor(turnout * 100 * 10 + 0.5)::BIGINT AS tenths
    FROM sums
)
SELECT * EXCLUDE (tenths), coalesce(printf('%.1f%%', tenths / 10), 'No data') AS turnout_text
FROM rated
