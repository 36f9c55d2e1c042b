WITH judged AS (
    SELECT election_date, ncid,
        coalesce(born > election_date[1:4]::INTEGER, false) AS unborn,
        coalesce(election_date[1:4]::INTEGER - born < 18, false) AS too_young,
        coalesce(registered_on > election_date, false) AS too_late
    FROM distinct_votes
    JOIN registrations USING (ncid)
)
SELECT election_date, ncid, CASE
    WHEN bool_and(unborn) THEN 'impossible_birth_year'
    WHEN bool_and(too_young) THEN 'under_age'
    WHEN bool_and(too_late) THEN 'registered_later'
    ELSE 'mixed' END AS reason
FROM judged
GROUP BY election_date, ncid
HAVING bool_and(too_young OR too_late)
