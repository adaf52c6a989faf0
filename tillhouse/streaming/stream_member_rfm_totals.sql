SELECT member_id, min(sold_on) AS first_sold_on, max(sold_on) AS last_sold_on,
    (DATE '2024-12-31' - last_sold_on)::INT AS recency_days, count(*) AS frequency,
    sum(quantity * unit_price::DECIMAL(28, 2) * (100 - discount_pct)) / 100 AS monetary
FROM (SELECT DISTINCT sale_id, member_id, sold_on, quantity, unit_price, discount_pct FROM sale_transactions)
SEMI JOIN members USING (member_id)
WHERE year(sold_on) IN (2023, 2024)
GROUP BY 1
