WITH shared AS (
    SELECT a.election_date AS earlier_election, b.election_date AS later_election, count(*) AS people
    FROM distinct_votes AS a
    JOIN distinct_votes AS b USING (ncid)
    GROUP BY ALL
), election_pairs AS (
    SELECT a.election_date AS earlier_election, b.election_date AS later_election,
        a.voters AS earlier_voters, b.voters AS later_voters
    FROM held_elections AS a
    JOIN held_elections AS b ON a.election_date < b.election_date
)
SELECT election_pairs.*, coalesce(people, 0) AS both_voters, both_voters / earlier_voters AS retention
FROM election_pairs
NATURAL LEFT JOIN shared
