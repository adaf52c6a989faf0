SELECT article_id, store_id, available,
    coalesce(sum(quantity) FILTER (sold_on >= DATE '2024-10-03'), 0)::BIGINT AS units_90d, max(sold_on) AS last_sold_on,
    CASE WHEN available <= 0 THEN 'out' WHEN units_90d <= 0 THEN 'dead' ELSE 'moving' END AS stock_state,
    CASE stock_state WHEN 'out' THEN 0 WHEN 'moving' THEN available * 90 / units_90d END AS days_of_cover
FROM current_stock LEFT JOIN (FROM sales WHERE sold_on <= DATE '2024-12-31') USING (article_id, store_id)
GROUP BY 1, 2, 3
