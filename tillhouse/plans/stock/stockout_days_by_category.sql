SELECT date_trunc('month', day)::DATE AS month_start, store_id, category_l1,
    count(*) AS observed_days, count(*) FILTER (is_out) AS out_days, out_days / observed_days AS out_rate,
    count(DISTINCT article_id) FILTER (is_out) AS articles_out
FROM stock_days LEFT JOIN merged_articles USING (article_id)
WHERE day - snapshot_on <= 27
GROUP BY 1, 2, 3
