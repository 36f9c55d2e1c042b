SELECT county_desc, party_cd, count(*) AS registered_count
FROM last_changes
WHERE change_type <> 'remove'
GROUP BY ALL
