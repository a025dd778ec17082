WITH fields AS (SELECT DISTINCT field_name FROM $validation_rules),
cells AS (
    SELECT * FROM insurance_raw
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (age, sex, bmi, children, smoker, region, charges))
)
SELECT field_name,
    count(row_id) - count(value) AS null_rows,
    count(*) FILTER (value SIMILAR TO ' *') AS blank_rows,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_rows,
    count(*) FILTER (regexp_matches(value, '[\r\n]')) AS line_break_rows,
    count(*) FILTER (regexp_matches(value, '[^\x00-\x7f]')) AS non_ascii_rows,
    count(*) FILTER (length(value) > 50) AS over_width_rows,
    max(length(value))::INTEGER AS max_length,
    count(DISTINCT value) AS distinct_values
FROM fields LEFT JOIN cells USING (field_name)
GROUP BY field_name
