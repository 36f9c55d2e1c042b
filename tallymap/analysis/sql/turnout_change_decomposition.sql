WITH steps AS (
    SELECT election_date, lag(election_date) OVER (ORDER BY election_date) AS previous_election
    FROM (SELECT DISTINCT election_date FROM county_buckets)
), sums AS (
    SELECT election_date, county_desc, party_cd, age_group, sum(registered_count) AS registered,
        sum(voted_count) AS votes
    FROM county_buckets
    GROUP BY ALL
    HAVING registered > 0
)
SELECT today.election_date, today.county_desc, previous_election, count(*) AS group_count,
    sum(past.votes) / sum(past.registered) AS previous_turnout,
    sum(today.votes / today.registered * past.registered) / sum(past.registered) AS same_mix_turnout,
    sum(today.votes) / sum(today.registered) AS turnout
FROM sums AS today
JOIN steps ON steps.election_date = today.election_date
JOIN sums AS past ON past.election_date = previous_election AND past.county_desc = today.county_desc
    AND past.party_cd IS NOT DISTINCT FROM today.party_cd AND past.age_group IS NOT DISTINCT FROM today.age_group
GROUP BY ALL
