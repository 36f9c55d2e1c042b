SELECT election_date, ncid, min(county_desc) AS voted_county_desc, min(loaded_at) AS first_loaded_at,
    CASE WHEN bool_and(late) THEN 'inserted'
        WHEN min(county_desc) IS DISTINCT FROM min(county_desc) FILTER (NOT late) THEN 'updated'
        ELSE 'kept' END AS merge_action
FROM (SELECT *, loaded_at::DATE - election_day > 21 AS late FROM dated_records)
GROUP BY ALL
