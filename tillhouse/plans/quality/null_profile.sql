WITH counts AS (
    SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(value) AS null_count,
        if(column_type = 'VARCHAR' AND table_name IN ('providers', 'articles', 'sale_transactions'), 0.05, 0) AS rate
    FROM model_columns LEFT JOIN cells USING (table_name, column_name)
    GROUP BY table_name, column_name, column_type
)
SELECT * EXCLUDE rate, null_count / nullif(row_count, 0) AS null_rate, rate::DOUBLE AS declared_rate,
    null_count > rate * row_count AS over_declared
FROM counts
