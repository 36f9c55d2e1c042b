-- The age group of each age from 17 (and below, or unknown) to 66 (and above).
SELECT age, CASE
    WHEN age BETWEEN 18 AND 25 THEN 'Age 18 - 25'
    WHEN age BETWEEN 26 AND 40 THEN 'Age 26 - 40'
    WHEN age BETWEEN 41 AND 65 THEN 'Age 41 - 65'
    WHEN age = 66 THEN 'Age Over 66'
    ELSE 'Age < 18 Or Invalid Birth Dates' END AS age_group
FROM generate_series(17, 66) AS ages(age)
