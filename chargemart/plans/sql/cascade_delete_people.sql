WITH lapsed AS (
    SELECT person_id FROM person EXCEPT SELECT person_id FROM insurance_policy WHERE policy_status = 'active'
), lapsed_policies AS (
    SELECT policy_id FROM insurance_policy JOIN lapsed USING (person_id)
), remaining AS (
    SELECT 'person' AS table_name, person_id AS row_key FROM person ANTI JOIN lapsed USING (person_id)
    UNION ALL SELECT 'health_profile', person_id FROM health_profile ANTI JOIN lapsed USING (person_id)
    UNION ALL SELECT 'insurance_policy', policy_id FROM insurance_policy ANTI JOIN lapsed USING (person_id)
    UNION ALL SELECT 'policy_charge', policy_id FROM policy_charge ANTI JOIN lapsed_policies USING (policy_id)
)
SELECT table_name, row_key, count(*) AS n_rows FROM remaining GROUP BY ALL
