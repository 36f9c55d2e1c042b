WITH residents AS (
    SELECT DISTINCT election_date, ncid, voted,
        regexp_replace(upper(trim(COLUMNS('street_address|zip_code'), ' ')), ' +', ' ', 'g')
    FROM eligible_rows
), households AS (
    SELECT election_date, street_address, zip_code, count(*) AS members, count(*) FILTER (voted) AS voters
    FROM residents
    WHERE street_address <> '' AND zip_code <> ''
    GROUP BY ALL
)
SELECT election_date, least(members, 6)::INTEGER AS household_size, count(*) AS household_count,
    sum(members)::BIGINT AS member_count, sum(voters)::BIGINT AS voted_count,
    count(*) FILTER (voters = members) AS all_voted, count(*) FILTER (voters = 0) AS none_voted
FROM households
GROUP BY ALL
