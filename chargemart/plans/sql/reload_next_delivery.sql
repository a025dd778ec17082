WITH runs AS (
    SELECT *, CASE WHEN landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1 ELSE 2 END AS run
    FROM $valid_line_records
), people AS (
    SELECT *, row_number() OVER (PARTITION BY run ORDER BY file_name, line_no) AS person_id FROM runs
)
SELECT person_id, person_id AS person_key, age, children, sex, smoker, region,
    min(run) OVER (PARTITION BY person_id) AS created_run,
    CASE WHEN run = 2 THEN charges END AS annual_charge
FROM people
QUALIFY run = max(run) OVER (PARTITION BY person_id)
