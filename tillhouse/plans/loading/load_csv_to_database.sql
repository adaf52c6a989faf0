WITH announced AS (
    SELECT target_table AS table_name, sum(expected_rows)::BIGINT AS expected_rows FROM landing_files GROUP BY 1
),
received AS (
    SELECT table_name, count(*) AS lines, bool_or(field_values IS NULL OR len(field_values) > width) AS is_damaged
    FROM landed_fields WHERE ordinal = 1 GROUP BY 1
)
SELECT table_name,
    CASE WHEN expected_rows IS NULL THEN 'skipped' WHEN is_damaged THEN 'failed' ELSE 'loaded' END AS load_state,
    CASE WHEN load_state = 'loaded' THEN coalesce(lines, 0) END AS rows_loaded,
    expected_rows,
    CASE 100 * abs(rows_loaded - expected_rows) <= expected_rows WHEN true THEN 'OK' WHEN false THEN 'DIFFERENCE' END
        AS count_status
FROM (SELECT DISTINCT table_name FROM model_columns)
LEFT JOIN announced USING (table_name)
LEFT JOIN received USING (table_name)
