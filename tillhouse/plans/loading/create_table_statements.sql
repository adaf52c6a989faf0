WITH typed AS (
    SELECT table_name, column_name, ordinal, max(length(value)) AS longest, CASE
        WHEN column_type IN ('BIGINT', 'INTEGER') THEN 'BIGINT'
        WHEN column_type = 'DOUBLE' OR column_type LIKE 'DECIMAL%' THEN 'FLOAT'
        WHEN column_type <> 'VARCHAR' THEN 'DATETIME2(0)'
        WHEN longest IS NULL THEN 'NVARCHAR(255)'
        WHEN longest > 4000 THEN 'NVARCHAR(MAX)'
        ELSE 'NVARCHAR(' || least(greatest(2 * longest, 50), 4000) || ')'
    END AS sql_type
    FROM model_columns LEFT JOIN cells USING (table_name, column_name)
    GROUP BY table_name, column_name, ordinal, column_type
)
SELECT table_name, count(*)::INT AS column_count,
    'CREATE TABLE dbo.[' || table_name || '] ('
        || string_agg('[' || column_name || '] ' || sql_type || ' NULL', ', ' ORDER BY ordinal) || ')' AS ddl
FROM typed
GROUP BY 1
