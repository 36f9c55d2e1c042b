SELECT e.election_date, feature_id, county_name, format('<strong>{} County</strong><br/>{}', county_name, coalesce(
    format('Turnout: {}<br/>Voted: {:,}<br/>Registered: {:,}',
        CASE WHEN registered_count = 0 THEN 'No data'
            ELSE printf('%.1f%%',
                floor(least(1, greatest(0, voted_count / registered_count)) * 100 * 10 + 0.5) / 10) END,
        voted_count, registered_count),
    'No data')) AS tooltip
FROM (SELECT DISTINCT election_date FROM turnout_buckets) AS e
JOIN map_features ON true
LEFT JOIN county_totals AS c ON c.election_date = e.election_date AND c.county_desc = county_key
