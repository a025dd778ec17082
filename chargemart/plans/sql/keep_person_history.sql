-- The history after a first load at the time below.
WITH run AS (SELECT TIMESTAMPTZ '2026-01-01 02:00:00+00' AS load_time),
source AS (SELECT * FROM $complete_people),
known AS (
    SELECT person_id, age, children, sex, smoker, region
    FROM dim_person
    LEFT JOIN dim_sex USING (sex_key)
    LEFT JOIN dim_smoker USING (smoker_key)
    LEFT JOIN dim_region USING (region_key)
),
begun AS (
    SELECT changed.*, if(person_key IS NULL, 1, 2) AS version_no, greatest(load_time, created_utc) AS valid_from
    FROM run, (SELECT * FROM source EXCEPT SELECT * FROM known) changed LEFT JOIN dim_person USING (person_id)
)
SELECT known.*, 1 AS version_no, created_utc AS valid_from, begun.valid_from AS valid_to
FROM known JOIN dim_person USING (person_id) LEFT JOIN begun USING (person_id)
UNION ALL BY NAME
SELECT * FROM begun
