SELECT folder, fields[4] AS ncid, upper(fields[2]) AS reg_county_desc, fields[29] AS party_cd,
    fields[27] AS race_code, fields[28] AS ethnic_code, fields[30] AS sex_code, fields[31] AS birth_year
FROM delivered_lines
WHERE file_name = 'voter_roster.txt' AND size <= 10000000 AND lower(trim(fields[4], ' ')) NOT IN ('', 'ncid')
