SELECT *, if(row_count = expected_rows, 'OK', 'ERROR') AS status
FROM (
    SELECT 'providers' AS table_name, count(*) AS row_count, 800::BIGINT AS expected_rows FROM providers
    UNION ALL SELECT 'stores', count(*), 150 FROM stores
    UNION ALL SELECT 'articles', count(*), 5005 FROM articles
    UNION ALL SELECT 'members', count(*), 50000 FROM members
    UNION ALL SELECT 'sale_transactions', count(*), 1001000 FROM sale_transactions
    UNION ALL SELECT 'stock_snapshots', count(*), 750000 FROM stock_snapshots
    UNION ALL SELECT 'sale_returns', count(*), 50000 FROM sale_returns
)
