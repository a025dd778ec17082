SELECT 'person' AS table_name, 'age' AS column_name, count(*) AS checked_rows,
    count(*) FILTER (age NOT BETWEEN 0 AND 120) AS violations
FROM person
UNION ALL
SELECT 'person', 'children', count(*), count(*) FILTER (children NOT BETWEEN 0 AND 20) FROM person
UNION ALL
SELECT 'person', 'sex', count(*), count(*) FILTER (sex NOT IN ('male', 'female')) FROM person
UNION ALL
SELECT 'person', 'region', count(*),
    count(*) FILTER (region NOT IN ('northeast', 'northwest', 'southeast', 'southwest'))
FROM person
UNION ALL
SELECT 'health_profile', 'bmi', count(*), count(*) FILTER (bmi NOT BETWEEN 10 AND 80) FROM health_profile
UNION ALL
SELECT 'health_profile', 'smoker', count(*), count(*) FILTER (smoker NOT IN ('yes', 'no')) FROM health_profile
UNION ALL
SELECT 'insurance_policy', 'policy_status', count(*),
    count(*) FILTER (policy_status NOT IN ('active', 'expired', 'cancelled'))
FROM insurance_policy
UNION ALL
SELECT 'policy_charge', 'annual_charge', count(*), count(*) FILTER (annual_charge < 0) FROM policy_charge
