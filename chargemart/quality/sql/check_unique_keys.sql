SELECT table_name, column_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'person' AS table_name, 'person_id' AS column_name, person_id::VARCHAR AS key_value FROM person
    UNION ALL SELECT 'person', 'stg_row_id', stg_row_id::VARCHAR FROM person
    UNION ALL SELECT 'health_profile', 'person_id', person_id::VARCHAR FROM health_profile
    UNION ALL SELECT 'insurance_policy', 'policy_id', policy_id::VARCHAR FROM insurance_policy
    UNION ALL SELECT 'insurance_policy', 'policy_number', policy_number FROM insurance_policy
    UNION ALL SELECT 'policy_charge', 'policy_id', policy_id::VARCHAR FROM policy_charge
    UNION ALL SELECT 'fact_insurance_charge', 'policy_id', policy_id::VARCHAR FROM fact_insurance_charge
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
