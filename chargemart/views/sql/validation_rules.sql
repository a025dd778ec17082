-- The validation rules in order of priority, with the reason that each gives.
SELECT * FROM (VALUES
    (1, 'age', 'age not numeric'),
    (2, 'age', 'age out of range'),
    (3, 'sex', 'invalid sex'),
    (4, 'bmi', 'bmi not numeric'),
    (5, 'bmi', 'bmi out of range'),
    (6, 'children', 'children not numeric'),
    (7, 'children', 'children out of range'),
    (8, 'smoker', 'invalid smoker'),
    (9, 'region', 'invalid region'),
    (10, 'charges', 'charges not numeric'),
    (11, 'charges', 'charges negative')
) AS rules (rule_no, field_name, reason)
