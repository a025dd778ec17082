WITH ids AS (
    SELECT person_id FROM person
    UNION ALL BY NAME SELECT person_id FROM health_profile
    UNION ALL BY NAME SELECT person_id, policy_id FROM insurance_policy
    UNION ALL BY NAME SELECT policy_id FROM policy_charge
    UNION ALL BY NAME SELECT person_id, person_key FROM dim_person
    UNION ALL BY NAME SELECT policy_id, person_key, fact_id FROM fact_insurance_charge
),
highest AS (SELECT greatest(max(COLUMNS(*)), 0) FROM ids),
unloaded AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS serial
    FROM $valid_staged_records ANTI JOIN person ON row_id = stg_row_id
),
added AS (
    SELECT row_id AS stg_row_id, person_id + serial AS person_id, policy_id + serial AS policy_id,
        person_key + serial AS person_key, fact_id + serial AS fact_id,
        age, sex, bmi, children, smoker, region, charges AS annual_charge
    FROM unloaded, highest
)
SELECT *,
    printf('POL-%06d', person_id) AS policy_number,
    printf('POL-%06d', person_id) IN (SELECT policy_number FROM insurance_policy) AS number_clash,
    strftime(DATE '2024-01-01' + (person_id % 365)::INTEGER, '%Y%m%d')::BIGINT AS policy_start_date_key
FROM added
