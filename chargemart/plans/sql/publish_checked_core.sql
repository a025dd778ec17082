WITH people AS (
    SELECT person_id AS row_key, CASE
        WHEN (age BETWEEN 0 AND 120 AND children BETWEEN 0 AND 20 AND sex IN ('male', 'female')
            AND region IN ('northeast', 'northwest', 'southeast', 'southwest')) IS NOT TRUE THEN 'invalid'
        WHEN stg_row_id IS NOT NULL AND person_id > min(person_id) OVER (PARTITION BY stg_row_id) THEN 'duplicate'
    END AS reason
    FROM person
), profiles AS (
    SELECT DISTINCT person_id AS row_key, CASE
        WHEN (bmi BETWEEN 10 AND 80 AND smoker IN ('yes', 'no')) IS NOT TRUE THEN 'invalid'
        WHEN person_id NOT IN (SELECT row_key FROM people WHERE reason IS NULL) THEN 'orphan'
    END AS reason
    FROM health_profile
), policies AS (
    SELECT policy_id AS row_key, CASE
        WHEN (policy_start_dt IS NOT NULL AND length(policy_number) <= 30
            AND policy_status IN ('active', 'expired', 'cancelled')) IS NOT TRUE THEN 'invalid'
        WHEN policy_id > min(policy_id) OVER (PARTITION BY policy_number) THEN 'duplicate'
        WHEN person_id NOT IN (SELECT row_key FROM people WHERE reason IS NULL) THEN 'orphan'
    END AS reason
    FROM insurance_policy
), charges AS (
    SELECT DISTINCT policy_id AS row_key, CASE
        WHEN (annual_charge >= 0 AND length(currency_code) <= 3) IS NOT TRUE THEN 'invalid'
        WHEN policy_id NOT IN (SELECT row_key FROM policies WHERE reason IS NULL) THEN 'orphan'
    END AS reason
    FROM policy_charge
)
SELECT * FROM (
    SELECT 'person' AS table_name, * FROM people
    UNION ALL SELECT 'health_profile', * FROM profiles
    UNION ALL SELECT 'insurance_policy', * FROM policies
    UNION ALL SELECT 'policy_charge', * FROM charges
)
WHERE reason IS NOT NULL
