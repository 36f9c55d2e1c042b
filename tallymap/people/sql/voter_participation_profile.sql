WITH people AS (
    SELECT ncid, list(election_date) AS attended FROM distinct_votes GROUP BY ALL
), patterns AS (
    SELECT ncid, attended,
        string_agg(list_contains(attended, election_date)::INTEGER, '' ORDER BY election_date) AS pattern
    FROM people
    JOIN held_elections ON true
    GROUP BY ALL
)
SELECT ncid, len(attended)::INTEGER AS vote_count, list_min(attended) AS first_election,
    list_max(attended) AS last_election,
    pattern, list_max([length(run) FOR run IN regexp_extract_all(pattern, '1+')])::INTEGER AS longest_streak
FROM patterns
