SELECT table_name, file_format,
    count(cells.table_name) FILTER (ordinal = 1) AS row_count,
    count(DISTINCT value) FILTER (ordinal = 1) AS distinct_ids,
    max(width) AS column_count,
    coalesce(sum(length(value)) FILTER (column_type = 'VARCHAR'), 0)::BIGINT AS text_chars,
    count(cells.table_name) FILTER (column_type <> 'VARCHAR' AND value IS NULL) AS null_values
FROM model_columns LEFT JOIN cells USING (table_name, column_name), (VALUES ('csv'), ('parquet')) formats (file_format)
GROUP BY ALL
