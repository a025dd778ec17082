WITH cells AS (
    SELECT 'dim_date' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'dim_sex', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_sex) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'dim_smoker', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_smoker) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'dim_region', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_region) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'dim_person', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_person) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'fact_insurance_charge', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_insurance_charge) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), widths (column_name, width) AS (
    VALUES ('month_name', 10), ('day_name', 10), ('sex', 10), ('smoker', 3), ('region', 20), ('currency_code', 3)
), unique_columns (table_name, names) AS (
    VALUES ('dim_date', ['date_key', 'date']), ('dim_sex', ['sex_key', 'sex']),
        ('dim_smoker', ['smoker_key', 'smoker']), ('dim_region', ['region_key', 'region']),
        ('dim_person', ['person_key', 'person_id']), ('fact_insurance_charge', ['fact_id', 'policy_id'])
), findings AS (
    SELECT table_name, column_name, 'not_null' AS rule_name, 1 AS n FROM cells WHERE value IS NULL
    UNION ALL
    SELECT table_name, column_name, 'width', 1 FROM cells JOIN widths USING (column_name) WHERE length(value) > width
    UNION ALL
    SELECT table_name, column_name, 'unique', count(value)
    FROM cells JOIN unique_columns USING (table_name)
    WHERE list_contains(names, column_name)
    GROUP BY table_name, column_name, value
    HAVING count(value) > 1
    UNION ALL
    SELECT table_name, column_name, 'foreign_key', orphan_rows
    FROM $check_foreign_keys
    WHERE table_name IN ('dim_person', 'fact_insurance_charge')
)
SELECT table_name, column_name, rule_name, sum(n)::BIGINT AS violations FROM findings GROUP BY ALL
