WITH daily AS (
    SELECT stores.store_id, day AS sale_day, count(sale_id) AS sale_count, coalesce(sum(amount), 0) AS takings
    FROM stores CROSS JOIN calendar LEFT JOIN sales ON sales.store_id = stores.store_id AND sold_on = day
    GROUP BY 1, 2
)
SELECT store_id, sale_day, sale_count, takings::DOUBLE AS revenue,
    avg(takings) OVER (days ROWS 6 PRECEDING)::DOUBLE AS mean_7d,
    sum(takings) OVER (PARTITION BY store_id, date_trunc('month', sale_day) ORDER BY sale_day)::DOUBLE AS month_to_date,
    lag(takings, 364) OVER days::DOUBLE AS revenue_year_ago
FROM daily
WINDOW days AS (PARTITION BY store_id ORDER BY sale_day)
