WITH given AS (
    SELECT 'sex' AS dimension_name, sex AS member, sex_key AS member_key FROM dim_sex
    UNION ALL SELECT 'smoker', smoker, smoker_key FROM dim_smoker
    UNION ALL SELECT 'region', region, region_key FROM dim_region
), seen AS (
    SELECT 'sex' AS dimension_name, sex AS member FROM person
    UNION SELECT 'smoker', smoker FROM health_profile
    UNION SELECT 'region', region FROM person
), highest AS (
    SELECT dimension_name, max(member_key) AS last_key FROM given GROUP BY dimension_name
)
SELECT *, false AS is_new FROM given
UNION ALL
SELECT dimension_name, member,
    coalesce(last_key, 0) + row_number() OVER (PARTITION BY dimension_name ORDER BY member), true
FROM (SELECT * FROM seen ANTI JOIN given USING (dimension_name, member))
LEFT JOIN highest USING (dimension_name)
WHERE member IS NOT NULL
