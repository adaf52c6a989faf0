SELECT store_id, sold_on, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
    sum(quantity * unit_price::DECIMAL(28, 2) * (100 - discount_pct)) / 100 AS revenue
FROM (SELECT DISTINCT sale_id, store_id, sold_on, quantity, unit_price, discount_pct FROM sale_transactions)
GROUP BY 1, 2
