WITH raw AS (SELECT * FROM insurance_raw)
SELECT * FROM $validated_rows
