WITH codes AS (
    SELECT DISTINCT election_date, dimension, trim(code, ' ') AS option_value
    FROM registered_by_bucket
    UNPIVOT INCLUDE NULLS (code FOR dimension IN (party_cd, race_code, ethnic_code, sex_code, age_group))
), entries AS (
    SELECT DISTINCT election_date, dimension, 0 AS position, 'All' AS option_value FROM codes
    UNION ALL
    SELECT election_date, dimension,
        row_number() OVER (PARTITION BY election_date, dimension ORDER BY option_value)::INTEGER,
        option_value
    FROM codes
    WHERE option_value <> ''
)
-- What the filters show for each known code.
SELECT *, coalesce((CASE dimension
    WHEN 'party_cd' THEN MAP {
        'CST': 'Constitution', 'DEM': 'Democratic', 'GRE': 'Green', 'LIB': 'Libertarian', 'NLB': 'No Labels',
        'REP': 'Republican', 'UNA': 'Unaffiliated'}
    WHEN 'race_code' THEN MAP {
        'A': 'Asian', 'B': 'Black or African American', 'I': 'Indian American or Alaska Native',
            'M': 'Two or More Races',
        'O': 'Other', 'P': 'Native Hawaiian or Pacific Islander', 'U': 'Undesignated', 'W': 'White'}
    WHEN 'ethnic_code' THEN MAP {'HL': 'Hispanic or Latino', 'NL': 'Not Hispanic or Not Latino', 'UN': 'Undesignated'}
    WHEN 'sex_code' THEN MAP {'F': 'Female', 'M': 'Male', 'U': 'Undesignated'}
    ELSE MAP {
        'Age < 18 Or Invalid Birth Dates': 'Age < 18 or invalid birth dates', 'Age 18 - 25': 'Age 18–25',
        'Age 26 - 40': 'Age 26–40', 'Age 41 - 65': 'Age 41–65', 'Age Over 66': 'Age 66+'}
    END)[option_value], option_value) AS option_label
FROM entries
