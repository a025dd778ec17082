WITH used AS (SELECT person_id FROM person UNION ALL SELECT person_id FROM health_profile)
SELECT row_id AS stg_row_id,
    (SELECT coalesce(max(person_id), 0) FROM used) + row_number() OVER (ORDER BY row_id) AS person_id,
    age, sex, region, children, bmi, smoker
FROM $valid_staged_records ANTI JOIN person ON row_id = stg_row_id
