WITH facts AS (
    SELECT 'sale_transactions' AS table_name, sale_id AS id, [sold_at, payment_type, channel] AS texts, sold_on AS day,
        quantity BETWEEN 1 AND 99 AS in_range, store_id, article_id, member_id, NULL::BIGINT AS sale_id
    FROM sale_transactions
    UNION ALL
    SELECT 'stock_snapshots', snapshot_id, [], snapshot_on, on_hand BETWEEN 0 AND 499, store_id, article_id, NULL, NULL
    FROM stock_snapshots
    UNION ALL
    SELECT 'sale_returns', return_id, [reason, channel, status], returned_on, quantity BETWEEN 1 AND 19,
        store_id, article_id, NULL, sale_id
    FROM sale_returns
),
counts AS (
    SELECT table_name, count(id) AS n, count(DISTINCT id) AS ids,
        coalesce(sum(len(texts)), 0) AS text_cells, coalesce(sum(list_count(texts)), 0) AS filled_cells,
        count(*) FILTER (NOT in_range OR day NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31') AS outside,
        count(id) FILTER (
            store_id NOT IN (SELECT store_id FROM stores) OR article_id NOT IN (SELECT article_id FROM articles)
            OR (member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members))
            OR (sale_id IS NOT NULL AND sale_id NOT IN (SELECT sale_id FROM sale_transactions))
        ) AS broken
    FROM (VALUES ('sale_transactions'), ('stock_snapshots'), ('sale_returns')) names (table_name)
    LEFT JOIN facts USING (table_name)
    GROUP BY 1
),
scores (table_name, rule_name, checked, failed, rate) AS (
    SELECT table_name, 'duplicate', n, n - ids, 0.001 FROM counts
    UNION ALL SELECT table_name, 'null_text', text_cells, text_cells - filled_cells, 0.05 FROM counts
    UNION ALL SELECT table_name, 'out_of_range', n, outside, 0.001 FROM counts
    UNION ALL SELECT table_name, 'broken_reference', n, broken, 0.005 FROM counts
)
SELECT table_name, rule_name, checked::BIGINT AS checked_count, failed::BIGINT AS failure_count,
    failed / nullif(checked, 0) AS failure_rate, rate::DOUBLE AS declared_rate,
        failure_count <= rate * checked_count AS passed
FROM scores
