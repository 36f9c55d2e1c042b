SELECT DISTINCT election_date, ncid
FROM dated_records
