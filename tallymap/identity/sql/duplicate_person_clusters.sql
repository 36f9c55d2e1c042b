WITH RECURSIVE links AS (
    SELECT DISTINCT a.ncid, b.ncid AS other
    FROM folded_registrations AS a
    JOIN folded_registrations AS b USING (first_name, last_name, born)
    WHERE a.ncid <> b.ncid AND (
        (a.street_address = b.street_address AND a.zip_code = b.zip_code)
        OR (a.phone_number = b.phone_number AND NOT regexp_full_match(a.phone_number, '0+')))
), reach AS (
    SELECT ncid, other FROM links
    UNION
    SELECT reach.ncid, links.other FROM reach JOIN links ON links.ncid = reach.other
)
SELECT ncid, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY ncid
