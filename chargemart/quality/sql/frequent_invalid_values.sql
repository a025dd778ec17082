WITH cells AS (
    SELECT field_name, raw_value, broken FROM $validated_staging
    UNPIVOT (raw_value FOR field_name IN (age, sex, bmi, children, smoker, region, charges))
)
SELECT field_name,
    row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, raw_value)::INTEGER AS value_rank,
    raw_value,
    count(*) AS n_rows
FROM cells JOIN $validation_rules USING (field_name)
WHERE broken[rule_no]
GROUP BY field_name, raw_value
QUALIFY value_rank <= 10
