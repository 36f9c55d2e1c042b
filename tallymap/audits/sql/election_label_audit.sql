WITH spellings AS (
    SELECT election_lbl, count(*) AS row_count, count(DISTINCT ncid) FILTER (usable) AS voter_count,
        count(*) FILTER (contains(election_lbl, '2025')) AS pattern_rows,
        string_split(trim(election_lbl, ' '), '/') AS parts
    FROM clean_history
    GROUP BY election_lbl
), dated AS (
    SELECT * EXCLUDE (parts), CASE WHEN regexp_full_match(election_lbl, ' *\d\d?/\d\d?/\d{4} *')
        THEN format('{}-{:0>2}-{:0>2}', parts[3], parts[1], parts[2]) END AS iso_date
    FROM spellings
)
SELECT *, CASE
    WHEN election_lbl IN (SELECT election_lbl FROM listed_elections) THEN 'listed'
    WHEN iso_date IN (SELECT election_date FROM listed_elections) THEN 'misspelt'
    WHEN iso_date IS NOT NULL THEN 'unlisted'
    ELSE 'unreadable' END AS status
FROM dated
