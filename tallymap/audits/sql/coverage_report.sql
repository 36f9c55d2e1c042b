WITH voted AS (
    SELECT election_date, count(*) AS voted_buckets FROM voted_by_bucket GROUP BY ALL
), lost AS (
    SELECT election_date, count(*) AS lost_buckets, sum(voted_count)::BIGINT AS lost_votes
    FROM lost_vote_buckets GROUP BY ALL
), totals AS (
    SELECT election_date, sum(registered_count)::BIGINT AS registered, sum(voted_count)::BIGINT AS votes,
        count(*) FILTER (registered_count = 0) AS empty_buckets
    FROM turnout_buckets
    GROUP BY ALL
)
SELECT election_date, coalesce(voted_buckets, 0) AS numerator_buckets,
    numerator_buckets - coalesce(lost_buckets, 0) AS matched_buckets, lost_votes,
    registered AS registered_count, votes AS voted_count, votes / nullif(registered, 0) AS turnout,
    coalesce(empty_buckets, 0) AS zero_registered_buckets
FROM listed_elections
LEFT JOIN voted USING (election_date)
LEFT JOIN lost USING (election_date)
LEFT JOIN totals USING (election_date)
