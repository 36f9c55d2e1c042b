-- With the election of 2023-10-03 wanted.
WITH offered AS (
    SELECT DISTINCT election_date FROM registered_by_bucket
    UNION ALL
    SELECT '2025-11-04' WHERE NOT EXISTS (SELECT 1 FROM registered_by_bucket)
)
SELECT election_date, row_number() OVER (ORDER BY election_date DESC)::INTEGER AS position,
    row_number() OVER (ORDER BY election_date = '2023-10-03' DESC, election_date DESC) = 1 AS selected
FROM offered
