SELECT election_date, ncid, voted_county_desc, reg_county_desc
FROM enriched_voters
WHERE voted_county_desc <> reg_county_desc
