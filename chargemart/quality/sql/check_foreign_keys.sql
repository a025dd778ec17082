SELECT table_name, column_name, missing_key, count(*) AS orphan_rows
FROM (
    SELECT 'health_profile' AS table_name, 'person_id' AS column_name, person_id AS missing_key
    FROM health_profile ANTI JOIN person USING (person_id)
    UNION ALL
    SELECT 'insurance_policy', 'person_id', person_id FROM insurance_policy ANTI JOIN person USING (person_id)
    UNION ALL
    SELECT 'policy_charge', 'policy_id', policy_id FROM policy_charge ANTI JOIN insurance_policy USING (policy_id)
    UNION ALL
    SELECT 'dim_person', 'sex_key', sex_key FROM dim_person ANTI JOIN dim_sex USING (sex_key)
    UNION ALL
    SELECT 'dim_person', 'smoker_key', smoker_key FROM dim_person ANTI JOIN dim_smoker USING (smoker_key)
    UNION ALL
    SELECT 'dim_person', 'region_key', region_key FROM dim_person ANTI JOIN dim_region USING (region_key)
    UNION ALL
    SELECT 'fact_insurance_charge', 'person_key', person_key
    FROM fact_insurance_charge ANTI JOIN dim_person USING (person_key)
    UNION ALL
    SELECT 'fact_insurance_charge', 'policy_start_date_key', policy_start_date_key
    FROM fact_insurance_charge ANTI JOIN dim_date ON policy_start_date_key = date_key
)
GROUP BY ALL
