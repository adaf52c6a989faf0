SELECT article_id, store_id, snapshot_on AS last_counted_on,
    count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
    CASE
        WHEN units > on_hand::BIGINT + in_transit THEN 'sold_beyond_stock'
        WHEN max(sold_on) < DATE '2024-10-03' THEN NULL
        WHEN snapshot_on IS NULL THEN 'never_counted'
        WHEN DATE '2024-12-31' - snapshot_on > 28 THEN 'overdue'
    END AS reason
FROM sales LEFT JOIN current_stock USING (article_id, store_id)
WHERE sold_on <= DATE '2024-12-31' AND (snapshot_on IS NULL OR sold_on > snapshot_on)
GROUP BY article_id, store_id, snapshot_on, on_hand, in_transit
HAVING reason IS NOT NULL
