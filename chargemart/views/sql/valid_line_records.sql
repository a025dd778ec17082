SELECT file_name, line_no, landed_at, age_i::TINYINT AS age, sex_txt AS sex, bmi_d AS bmi,
    children_i::TINYINT AS children, smoker_txt AS smoker, region_txt AS region, charges_d AS charges
FROM $validated_lines
WHERE reject_reason IS NULL
