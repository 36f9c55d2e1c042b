WITH partisan AS (
    SELECT election_date, ncid, min(upper(trim(voted_party_cd, ' '))) AS party
    FROM dated_records
    WHERE trim(voted_party_cd, ' ') <> ''
    GROUP BY ALL
), moves AS (
    SELECT later.election_date, earlier.party AS from_party, later.party AS to_party, count(*) AS voter_count
    FROM partisan AS later
    ASOF JOIN partisan AS earlier ON later.ncid = earlier.ncid AND later.election_date > earlier.election_date
    GROUP BY ALL
)
SELECT *, voter_count / sum(voter_count) OVER (PARTITION BY election_date, from_party) AS share
FROM moves
