SELECT loaded_at::DATE AS arrival_day, county_desc, count(*) AS record_count,
    count(*) FILTER (NOT usable) AS bad_id_count,
    count(*) FILTER (usable AND known IS NULL) AS unmatched_count,
    count(*) FILTER (loaded_at::DATE - election_day > 21) AS late_count
FROM clean_history
LEFT JOIN (SELECT DISTINCT ncid, true AS known FROM registrations WHERE county_desc IS NOT NULL) USING (ncid)
GROUP BY ALL
