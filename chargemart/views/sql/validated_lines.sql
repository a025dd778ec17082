WITH raw AS (SELECT * FROM $split_lines)
SELECT * FROM $validated_rows
