SELECT * FROM insurance_raw ORDER BY row_id LIMIT 10
