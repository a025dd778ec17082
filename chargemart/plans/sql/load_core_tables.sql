SELECT person_id, row_id AS stg_row_id, age, sex, region, children, bmi, smoker,
    person_id AS policy_id,
    printf('POL-%06d', person_id) AS policy_number,
    DATE '2024-01-01' + (person_id % 365)::INTEGER AS policy_start_dt,
    'active' AS policy_status,
    charges AS annual_charge,
    'USD' AS currency_code
FROM (SELECT *, row_number() OVER (ORDER BY row_id) AS person_id FROM $valid_staged_records)
