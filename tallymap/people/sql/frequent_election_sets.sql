-- With a minimum support of 10%. A set grows by one later election at a time and keeps its people.
WITH RECURSIVE electorate AS (
    SELECT count(DISTINCT ncid) AS people FROM distinct_votes
), grown AS (
    SELECT [election_date] AS dates, ncid, count(*) OVER (PARTITION BY election_date) AS voter_count FROM distinct_votes
    UNION ALL
    SELECT list_append(dates, election_date), ncid, count(*) OVER (PARTITION BY dates, election_date)
    FROM grown
    JOIN distinct_votes USING (ncid)
    WHERE election_date > dates[-1] AND voter_count * 10 >= (SELECT people FROM electorate)
)
SELECT DISTINCT array_to_string(dates, ',') AS elections, len(dates)::INTEGER AS set_size, voter_count,
    voter_count / people AS support
FROM grown
JOIN electorate ON voter_count * 10 >= people
