SELECT * REPLACE (coalesce(voted_count, 0) AS voted_count),
    coalesce(voted_count, 0) / nullif(registered_count, 0) AS turnout_rate
FROM registered_by_bucket
NATURAL LEFT JOIN voted_by_bucket
