WITH relations (child_table, child_column, parent_table) AS (
    VALUES
        ('articles', 'provider_id', 'providers'),
        ('sale_transactions', 'member_id', 'members'),
        ('sale_transactions', 'store_id', 'stores'),
        ('sale_transactions', 'article_id', 'articles'),
        ('stock_snapshots', 'article_id', 'articles'),
        ('stock_snapshots', 'store_id', 'stores'),
        ('sale_returns', 'sale_id', 'sale_transactions'),
        ('sale_returns', 'article_id', 'articles'),
        ('sale_returns', 'store_id', 'stores')
),
links AS (
    SELECT relations.*, child.table_name AS child_row, child.value,
        child.value IS NOT NULL AND parent.value IS NULL AS is_orphan
    FROM relations
    LEFT JOIN cells child ON child.table_name = child_table AND child.column_name = child_column
    LEFT JOIN (SELECT DISTINCT * FROM cells WHERE column_name LIKE '%_id') parent
        ON parent.table_name = parent_table AND parent.column_name = child_column AND parent.value = child.value
)
SELECT child_table, child_column, parent_table, count(child_row) AS child_rows, child_rows - count(value) AS null_keys,
    count(*) FILTER (is_orphan) AS orphan_rows, count(DISTINCT value) FILTER (is_orphan) AS orphan_keys,
    orphan_rows / nullif(child_rows, 0) AS orphan_rate
FROM links
GROUP BY 1, 2, 3
