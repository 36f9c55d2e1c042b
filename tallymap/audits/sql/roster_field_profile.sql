WITH layout AS (
    SELECT (row_number() OVER () - 1)::INTEGER AS position, column_name FROM (DESCRIBE voter_roster)
), frequencies AS (
    SELECT column_name, cell, trim(cell, ' ') <> '' AS filled, count(*) AS frequency
    FROM clean_roster UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT position, column_name,
    coalesce(sum(frequency) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(frequency) FILTER (NOT filled), 0)::BIGINT AS blank_count,
    count(*) FILTER (filled) AS distinct_count,
    max(length(cell)::INTEGER) FILTER (filled) AS max_length,
    first(cell ORDER BY frequency DESC, cell) FILTER (filled) AS top_value,
    max(frequency) FILTER (filled) AS top_count
FROM layout
LEFT JOIN frequencies USING (column_name)
GROUP BY ALL
