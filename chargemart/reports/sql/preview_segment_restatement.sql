SELECT f.region AS old_region, f.smoker AS old_smoker,
    coalesce(p.region, f.region) AS new_region, coalesce(p.smoker, f.smoker) AS new_smoker,
    count(DISTINCT person_id) AS people, count(*) AS facts, sum(annual_charge)::DECIMAL(22, 2) AS total_charge
FROM $labelled_facts f LEFT JOIN $complete_people p USING (person_id)
GROUP BY ALL
