-- Over the 4 newest elections.
WITH recent AS (
    SELECT election_date FROM held_elections ORDER BY election_date DESC LIMIT 4
), active AS (
    SELECT ncid, min(county_desc) AS county_desc
    FROM registrations
    WHERE status_cd = 'A' AND registered_on <= (SELECT min(election_date) FROM recent)
    GROUP BY ALL
)
SELECT ncid, county_desc, count(election_date)::INTEGER AS earlier_votes, max(election_date) AS last_election
FROM active
LEFT JOIN distinct_votes USING (ncid)
WHERE ncid NOT IN (SELECT ncid FROM distinct_votes JOIN recent USING (election_date))
GROUP BY ALL
