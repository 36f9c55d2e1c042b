WITH stays AS (
    SELECT *, lag(valid_to) OVER in_county AS previous_end, lead(valid_from) OVER in_county AS next_start
    FROM roster_versions
    WINDOW in_county AS (PARTITION BY ncid, county_desc ORDER BY version_no)
), movements AS (
    SELECT county_desc, valid_from AS instant, true AS inward FROM stays WHERE valid_from IS DISTINCT FROM previous_end
    UNION ALL
    SELECT county_desc, valid_to, false FROM stays WHERE valid_to IS DISTINCT FROM next_start
), monthly AS (
    SELECT date_trunc('month', instant)::DATE AS month, county_desc,
        count(*) FILTER (inward) AS gained, count(*) FILTER (NOT inward) AS lost
    FROM movements
    GROUP BY ALL
)
SELECT *, sum(gained - lost) OVER (PARTITION BY county_desc ORDER BY month)::BIGINT AS registered_count
FROM monthly
