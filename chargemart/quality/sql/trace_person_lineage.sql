WITH compared AS (
    SELECT person_id, stg_row_id, row_id, reject_reason,
        concat_ws(',',
            CASE WHEN p.age IS DISTINCT FROM age_i THEN 'age' END,
            CASE WHEN p.sex IS DISTINCT FROM sex_txt THEN 'sex' END,
            CASE WHEN p.region IS DISTINCT FROM region_txt THEN 'region' END,
            CASE WHEN p.children IS DISTINCT FROM children_i THEN 'children' END
        ) AS differences
    FROM person p LEFT JOIN $validated_staging ON row_id = stg_row_id
    WHERE stg_row_id IS NOT NULL
)
SELECT person_id, stg_row_id,
    CASE
        WHEN row_id IS NULL THEN 'missing'
        WHEN reject_reason IS NOT NULL THEN 'rejected'
        WHEN differences <> '' THEN 'changed'
        ELSE 'same'
    END AS outcome,
    CASE WHEN outcome = 'changed' THEN differences END AS changed_fields
FROM compared
