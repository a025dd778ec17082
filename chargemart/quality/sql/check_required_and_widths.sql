WITH nulls AS (
    SELECT 'person' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (stg_row_id))) FROM person) ON COLUMNS(*))
    UNION ALL
    SELECT 'health_profile', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM health_profile) ON COLUMNS(*))
    UNION ALL
    SELECT 'insurance_policy', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM insurance_policy) ON COLUMNS(*))
    UNION ALL
    SELECT 'policy_charge', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM policy_charge) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, 'not_null' AS rule_name, value AS violations FROM nulls
UNION ALL SELECT 'person', 'sex', 'width', count(*) FILTER (length(sex) > 10) FROM person
UNION ALL SELECT 'person', 'region', 'width', count(*) FILTER (length(region) > 20) FROM person
UNION ALL SELECT 'health_profile', 'smoker', 'width', count(*) FILTER (length(smoker) > 3) FROM health_profile
UNION ALL
SELECT 'insurance_policy', 'policy_number', 'width', count(*) FILTER (length(policy_number) > 30) FROM insurance_policy
UNION ALL
SELECT 'insurance_policy', 'policy_status', 'width', count(*) FILTER (length(policy_status) > 10) FROM insurance_policy
UNION ALL
SELECT 'policy_charge', 'currency_code', 'width', count(*) FILTER (length(currency_code) > 3) FROM policy_charge
