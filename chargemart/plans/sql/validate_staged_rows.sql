SELECT row_id, age_i, sex_txt, bmi_d, children_i, smoker_txt, region_txt, charges_d, reject_reason
FROM $validated_staging
