WITH facts AS (SELECT * FROM $labelled_facts),
quartiles AS (
    SELECT age, smoker,
        list(annual_charge ORDER BY annual_charge)[ceil(count(*) * 0.25)::BIGINT] AS q1,
        list(annual_charge ORDER BY annual_charge)[ceil(count(*) * 0.75)::BIGINT] AS q3
    FROM facts
    GROUP BY age, smoker
)
SELECT fact_id, policy_id, age, smoker, annual_charge, q1, q3,
    CASE
        WHEN annual_charge > q3 + 3 * (q3 - q1) THEN 'high'
        WHEN annual_charge < q1 - 3 * (q3 - q1) THEN 'low'
    END AS direction
FROM facts JOIN quartiles USING (age, smoker)
WHERE direction IS NOT NULL
