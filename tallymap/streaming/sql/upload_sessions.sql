-- With a gap of 60 minutes.
WITH instants AS (
    SELECT county_desc, loaded_at, count(*) AS records,
        loaded_at > lag(loaded_at) OVER (PARTITION BY county_desc ORDER BY loaded_at) + INTERVAL 60 MINUTE
            AS after_pause
    FROM clean_history
    WHERE trim(county_desc, ' ') <> ''
    GROUP BY county_desc, loaded_at
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY county_desc ORDER BY loaded_at) AS session_no
    FROM instants
)
SELECT county_desc, min(loaded_at) AS session_start, max(loaded_at) AS session_end, sum(records)::BIGINT AS record_count
FROM numbered
GROUP BY county_desc, session_no
