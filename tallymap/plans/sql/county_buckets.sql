-- The buckets that can be placed in a county, with its name trimmed.
SELECT * REPLACE (trim(county_desc, ' ') AS county_desc)
FROM turnout_buckets
WHERE trim(county_desc, ' ') <> ''
