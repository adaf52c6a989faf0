SELECT provider_id, lead_days, quality_score, count(DISTINCT article_id) AS article_count,
    coalesce(sum(sold), 0)::BIGINT AS units_sold, coalesce(sum(amount), 0)::DOUBLE AS revenue,
    coalesce(sum(returned), 0)::BIGINT AS units_returned,
    count(is_out) AS snapshot_count, count(*) FILTER (is_out) AS stockout_count,
    if(units_sold > 0, units_returned / units_sold, NULL) AS return_rate,
    stockout_count / nullif(snapshot_count, 0) AS stockout_rate
FROM merged_providers p
LEFT JOIN merged_articles USING (provider_id)
LEFT JOIN (
    SELECT article_id, quantity AS sold, amount FROM sales
    UNION ALL BY NAME SELECT article_id, quantity AS returned FROM sale_returns
    UNION ALL BY NAME SELECT article_id, is_out FROM stock
) USING (article_id)
WHERE p.is_active = 1
GROUP BY 1, 2, 3
