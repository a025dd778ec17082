WITH sexes AS (
    SELECT sex, row_number() OVER (ORDER BY sex) AS sex_key FROM person WHERE sex IS NOT NULL GROUP BY sex
), smokers AS (
    SELECT smoker, row_number() OVER (ORDER BY smoker) AS smoker_key
    FROM health_profile WHERE smoker IS NOT NULL GROUP BY smoker
), regions AS (
    SELECT region, row_number() OVER (ORDER BY region) AS region_key
    FROM person WHERE region IS NOT NULL GROUP BY region
), totals AS (
    SELECT person_id, count(*) AS facts, sum(annual_charge)::DECIMAL(22, 2) AS total_charge,
        min(policy_start_date_key) AS first_date_key
    FROM $loadable_policies
    GROUP BY person_id
)
SELECT person_id, row_number() OVER (ORDER BY person_id) AS person_key, age, children,
    sex_key, smoker_key, region_key, coalesce(facts, 0) AS facts, total_charge, first_date_key
FROM $complete_people
JOIN sexes USING (sex)
JOIN smokers USING (smoker)
JOIN regions USING (region)
LEFT JOIN totals USING (person_id)
