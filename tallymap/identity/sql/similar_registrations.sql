-- Names are compared by slicing, because DuckDB's levenshtein counts bytes instead of code points.
SELECT a.ncid AS ncid_a, b.ncid AS ncid_b, min((a.first_name <> b.first_name)::INTEGER) AS name_distance
FROM folded_registrations AS a
JOIN folded_registrations AS b USING (last_name, street_address, zip_code, born)
WHERE a.ncid < b.ncid AND list_bool_or([
    a.first_name[:cut] = b.first_name[:cut] AND (
        a.first_name[cut + 2:] IN (b.first_name[cut + 1:], b.first_name[cut + 2:])
        OR a.first_name[cut + 1:] = b.first_name[cut + 2:])
    FOR cut IN range(length(a.first_name) + 1)])
GROUP BY ALL
