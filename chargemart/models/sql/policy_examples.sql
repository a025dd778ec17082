SELECT policy_id, person_id, age, sex, region, children, bmi, smoker, annual_charge
FROM $policies_with_charges
JOIN person USING (person_id)
JOIN (SELECT DISTINCT * FROM health_profile) USING (person_id)
WHERE annual_charge >= 0 AND age BETWEEN 0 AND 120 AND children BETWEEN 0 AND 20 AND bmi BETWEEN 10 AND 80
    AND sex IN ('male', 'female') AND smoker IN ('yes', 'no')
    AND region IN ('northeast', 'northwest', 'southeast', 'southwest')
