SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS copies,
    age, sex, bmi, children, smoker, region, charges
FROM $valid_staged_records
GROUP BY ALL
HAVING count(*) > 1
