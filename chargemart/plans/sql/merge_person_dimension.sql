WITH source AS (
    SELECT person_id, age, children, sex_key, smoker_key, region_key
    FROM $complete_people JOIN dim_sex USING (sex) JOIN dim_smoker USING (smoker) JOIN dim_region USING (region)
)
SELECT person_id, person_key, s.age, s.children, s.sex_key, s.smoker_key, s.region_key, created_utc,
    CASE WHEN (s.age, s.children, s.sex_key, s.smoker_key, s.region_key)
        = (d.age, d.children, d.sex_key, d.smoker_key, d.region_key)
    THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM source s JOIN dim_person d USING (person_id)
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM dim_person ANTI JOIN source USING (person_id)
UNION ALL BY NAME
SELECT *,
    (SELECT coalesce(max(person_key), 0) FROM dim_person) + row_number() OVER (ORDER BY person_id) AS person_key,
    TIMESTAMPTZ '2026-01-01 02:00:00+00' AS created_utc,
    'inserted' AS merge_action
FROM source ANTI JOIN dim_person USING (person_id)
