WITH compared AS (FROM model_columns WHERE column_type NOT IN ('BIGINT', 'DATE', 'TIMESTAMP')),
sides AS (
    SELECT table_name, column_name, value, true AS is_stored FROM cells
    UNION ALL
    SELECT table_name, column_name, field[ordinal], false
    FROM well_formed_lines JOIN compared ON table_name = target_table
),
counts AS (
    SELECT table_name, column_name,
        if(column_type = 'VARCHAR', value, NULL) AS label,
        if(column_type = 'DOUBLE', try_cast(value AS DOUBLE), NULL) AS measure,
        if(column_type NOT IN ('VARCHAR', 'DOUBLE'), try_cast(value AS DECIMAL(18, 2)), NULL) AS amount,
        count_if(is_stored) AS stored, count_if(NOT is_stored) AS landed
    FROM sides JOIN compared USING (table_name, column_name)
    WHERE value NOT IN (FROM null_spellings)
    GROUP BY ALL
),
gaps AS (
    SELECT *, nullif(sum(stored) OVER whole, 0) AS all_stored, nullif(sum(landed) OVER whole, 0) AS all_landed,
        abs(stored / all_stored - landed / all_landed) AS gap,
        abs(sum(stored) OVER so_far / all_stored - sum(landed) OVER so_far / all_landed) AS cumulative_gap
    FROM counts
    WINDOW whole AS (PARTITION BY table_name, column_name),
        so_far AS (PARTITION BY table_name, column_name ORDER BY measure, amount)
)
SELECT table_name, column_name,
    coalesce(sum(stored), 0)::BIGINT AS stored_count, coalesce(sum(landed), 0)::BIGINT AS landed_count,
    if(column_type = 'VARCHAR', sum(gap) / 2, max(cumulative_gap)) AS distance
FROM compared LEFT JOIN gaps USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
