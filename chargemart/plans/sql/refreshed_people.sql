-- The person dimension after a whole warehouse load, with labels in place of category keys.
WITH source AS (SELECT * FROM $complete_people),
members AS (SELECT * FROM $extend_category_dimensions)
SELECT person_key, source.* FROM source JOIN dim_person USING (person_id)
UNION ALL
SELECT (SELECT coalesce(max(person_key), 0) FROM dim_person) + row_number() OVER (ORDER BY person_id), *
FROM source ANTI JOIN dim_person USING (person_id)
UNION ALL
SELECT person_key, person_id, age, children, sex.member, smoker.member, region.member
FROM (SELECT * FROM dim_person ANTI JOIN source USING (person_id))
LEFT JOIN members sex ON sex.dimension_name = 'sex' AND sex.member_key = sex_key
LEFT JOIN members smoker ON smoker.dimension_name = 'smoker' AND smoker.member_key = smoker_key
LEFT JOIN members region ON region.dimension_name = 'region' AND region.member_key = region_key
