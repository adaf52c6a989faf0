SELECT sale_id, s.article_id, s.store_id, sold_on, snapshot_id, (sold_on - snapshot_on)::INT AS snapshot_age_days,
    available, is_out AS sold_while_out
FROM sales s
ASOF LEFT JOIN daily_stock d ON s.article_id = d.article_id AND s.store_id = d.store_id AND sold_on >= snapshot_on
