SELECT election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group, turnout, CASE
    WHEN turnout IS NULL OR rated_counties < 5 THEN turnout
    WHEN lo = hi THEN 0.5
    ELSE (least(hi, greatest(lo, turnout)) - lo) / (hi - lo) END AS scaled
FROM slice_cube
NATURAL JOIN slice_scale_bounds
