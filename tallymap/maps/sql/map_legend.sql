SELECT election_date, party_cd, race_code, ethnic_code, sex_code, age_group, stop_no, stop_no / 4 AS t,
    floor(CASE WHEN stop_no = 4 THEN hi * 100
        ELSE lo * 100 + (hi * 100 - lo * 100) * t END + 0.5)::BIGINT || '%' AS stop_label,
    ['#fee5d9', '#fdcab5', '#fcae91', '#d52823', '#a50f15'][stop_no + 1] AS fill_color
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS stop_no FROM slice_scale_bounds)
