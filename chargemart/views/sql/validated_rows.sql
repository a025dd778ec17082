-- The relation `raw` with each field typed, the result of each rule, and the first broken rule.
WITH cleaned AS (
    SELECT *,
        trim(regexp_replace(age, '[\r\n]', '', 'g'), ' ') AS age_text,
        trim(regexp_replace(bmi, '[\r\n]', '', 'g'), ' ') AS bmi_text,
        trim(regexp_replace(children, '[\r\n]', '', 'g'), ' ') AS children_text,
        trim(regexp_replace(charges, '[\r\n]', '', 'g'), ' ') AS charges_text
    FROM raw
), typed AS (
    SELECT *,
        CASE WHEN age_text SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(age_text AS INTEGER) END AS age_i,
        lower(trim(sex, ' ')) AS sex_txt,
        CASE WHEN bmi_text SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'
            THEN TRY_CAST(TRY_CAST(bmi_text AS DECIMAL(38, 2)) AS DECIMAL(5, 2)) END AS bmi_d,
        CASE WHEN children_text SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(children_text AS INTEGER) END AS children_i,
        lower(trim(smoker, ' ')) AS smoker_txt,
        lower(trim(region, ' ')) AS region_txt,
        CASE WHEN charges_text SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'
            THEN TRY_CAST(TRY_CAST(charges_text AS DECIMAL(38, 2)) AS DECIMAL(12, 2)) END AS charges_d
    FROM cleaned
), judged AS (
    SELECT *, [
        age_i IS NULL,
        coalesce(age_i NOT BETWEEN 0 AND 120, false),
        coalesce(sex_txt NOT IN ('male', 'female'), true),
        bmi_d IS NULL,
        coalesce(bmi_d NOT BETWEEN 10 AND 80, false),
        children_i IS NULL,
        coalesce(children_i NOT BETWEEN 0 AND 20, false),
        coalesce(smoker_txt NOT IN ('yes', 'no'), true),
        coalesce(region_txt NOT IN ('northeast', 'northwest', 'southeast', 'southwest'), true),
        charges_d IS NULL,
        coalesce(charges_d < 0, false)
    ] AS broken
    FROM typed
)
SELECT judged.*, rules.reason AS reject_reason, rules.field_name AS failed_field
FROM judged LEFT JOIN $validation_rules rules ON rules.rule_no = list_position(broken, true)
