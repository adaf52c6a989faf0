SELECT date_trunc('month', sold_on)::DATE AS sale_month, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
    count(received_at) AS added_count, count(*) FILTER (received_at::DATE - sold_on > 1) AS late_count
FROM (FROM sales UNION ALL BY NAME FROM delivered_sales ANTI JOIN sales USING (sale_id))
GROUP BY 1
