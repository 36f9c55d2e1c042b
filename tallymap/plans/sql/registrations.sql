-- The roster rows that name a person, with their birth year and registration day where readable.
SELECT *,
    CASE WHEN regexp_full_match(birth_year, ' *[+-]?\d+ *') THEN try_cast(birth_year AS INTEGER)::BIGINT END AS born,
    CASE WHEN regexp_full_match(registr_dt, '\d\d/\d\d/\d{4}') AND registr_dt NOT LIKE '%/0000'
        THEN try_strptime(registr_dt, '%m/%d/%Y')::DATE::VARCHAR END AS registered_on
FROM clean_roster
WHERE lower(trim(ncid, ' ')) NOT IN ('', 'ncid')
