SELECT date_trunc('month', sold_on)::DATE AS sale_month, count(*) AS row_count,
    count(DISTINCT sale_id) AS distinct_sales,
    sum(quantity)::BIGINT AS units, count(*) FILTER (channel IS NULL) AS null_channels
FROM sale_transactions
GROUP BY 1
