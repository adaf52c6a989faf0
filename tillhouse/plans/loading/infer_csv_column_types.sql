SELECT table_name, column_name, ordinal, count(*) - count(value) AS null_count, max(length(value))::INT AS max_length,
    CASE
        WHEN null_count = 0 AND bool_and(value SIMILAR TO '-?\d{1,18}') THEN 'BIGINT'
        WHEN bool_and(value SIMILAR TO '-?\d+(\.\d+)?') IS NOT FALSE THEN 'FLOAT'
        WHEN max_length > 4000 THEN 'NVARCHAR(MAX)'
        ELSE 'NVARCHAR(' || least(greatest(2 * max_length, 50), 4000) || ')'
    END AS sql_type
FROM landed_fields
WHERE field_values IS NOT NULL
GROUP BY 1, 2, 3
