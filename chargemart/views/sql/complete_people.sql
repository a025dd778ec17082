-- People with a health profile and all five attributes of the person dimension.
SELECT DISTINCT person_id, age, children, sex, smoker, region
FROM person JOIN health_profile USING (person_id)
WHERE age IS NOT NULL AND children IS NOT NULL AND sex IS NOT NULL AND smoker IS NOT NULL AND region IS NOT NULL
