SELECT 'members' AS table_name, member_id AS record_id, 'purchase_before_registration' AS rule_name,
    registered_on - last_purchase_on AS excess
FROM members WHERE last_purchase_on < registered_on
UNION ALL SELECT 'stock_snapshots', snapshot_id, 'min_not_below_max', min_level::BIGINT - max_level
FROM stock WHERE min_level >= max_level
UNION ALL SELECT 'stock_snapshots', snapshot_id, 'reserved_over_on_hand', -available
FROM stock WHERE reserved > on_hand
UNION ALL SELECT 'sale_transactions', sale_id, 'sale_before_registration', registered_on - sold_on
FROM sales JOIN members USING (member_id) WHERE sold_on < registered_on
UNION ALL SELECT 'sale_transactions', sale_id, 'sale_before_article', created_at::DATE - sold_on
FROM sales JOIN merged_articles USING (article_id) WHERE sold_on < created_at::DATE
