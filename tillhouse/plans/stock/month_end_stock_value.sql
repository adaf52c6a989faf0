SELECT day AS month_end, store_id, count(*) AS article_count, sum(on_hand)::BIGINT AS stock_units,
    coalesce(sum(on_hand * list_price::DECIMAL(28, 2)), 0)::DOUBLE AS stock_value,
    count(*) FILTER (list_price IS NULL) AS unpriced_articles, coalesce(sum(units), 0)::BIGINT AS units_sold,
    if(stock_units > 0, units_sold / stock_units, NULL) AS turnover
FROM stock_days
LEFT JOIN merged_articles USING (article_id)
LEFT JOIN (SELECT article_id, store_id, last_day(sold_on) AS day, sum(quantity) AS units FROM sales GROUP BY ALL)
    USING (article_id, store_id, day)
WHERE day = last_day(day)
GROUP BY 1, 2
