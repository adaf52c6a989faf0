SELECT article_id, store_id, provider_id, available, in_transit, units / 90 AS daily_demand,
    units * lead_days / 90 AS lead_demand, greatest(max_level - available - in_transit, 0) AS order_quantity
FROM (
    SELECT *, (
        SELECT coalesce(sum(quantity), 0) FROM sales s
        WHERE s.article_id = c.article_id AND s.store_id = c.store_id
            AND sold_on BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'
    ) AS units
    FROM current_stock c
)
JOIN merged_articles USING (article_id)
JOIN merged_providers USING (provider_id)
WHERE max_level IS NOT NULL AND 90 * (available - min_level) < units * lead_days
