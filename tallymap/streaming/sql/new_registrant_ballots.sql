-- Within 45 days of registering.
SELECT change_id, election_date, ncid, changed_at AS registered_at, min(loaded_at) AS first_loaded_at
FROM clean_changes
JOIN dated_records USING (ncid)
WHERE change_type = 'add' AND loaded_at BETWEEN changed_at AND changed_at + INTERVAL 45 DAY
GROUP BY ALL
