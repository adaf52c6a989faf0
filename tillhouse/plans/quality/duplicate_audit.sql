SELECT table_name, record_id, row_count, distinct_rows,
    len([1 FOR n IN value_counts IF n > 1])::INT AS conflict_columns,
    CASE WHEN distinct_rows = 1 THEN 'exact' WHEN conflict_columns > 0 THEN 'conflict' ELSE 'nulls_only' END
        AS duplicate_kind
FROM (
    SELECT 'providers' AS table_name, provider_id AS record_id, count(*) AS row_count,
        count(DISTINCT t) AS distinct_rows,
        list_value(UNPACK(count(DISTINCT COLUMNS(*)))) AS value_counts
    FROM providers t GROUP BY provider_id
    UNION ALL
    SELECT 'articles', article_id, count(*), count(DISTINCT t), list_value(UNPACK(count(DISTINCT COLUMNS(*))))
    FROM articles t GROUP BY article_id
    UNION ALL
    SELECT 'sale_transactions', sale_id, count(*), count(DISTINCT t), list_value(UNPACK(count(DISTINCT COLUMNS(*))))
    FROM sale_transactions t GROUP BY sale_id
)
WHERE row_count > 1
