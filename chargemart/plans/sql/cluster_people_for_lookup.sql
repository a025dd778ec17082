SELECT DISTINCT person_id, age, children, bmi
FROM person JOIN health_profile USING (person_id)
WHERE region = 'southeast' AND sex = 'male' AND age BETWEEN 40 AND 64 AND smoker = 'yes' AND bmi BETWEEN 30 AND 80
