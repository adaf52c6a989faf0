WITH daily AS (
    SELECT stores.store_id, day, count(sale_id) AS sale_count
    FROM stores CROSS JOIN calendar LEFT JOIN sales ON sales.store_id = stores.store_id AND sold_on = day
    GROUP BY 1, 2
),
history AS (
    SELECT today.*, past.sale_count AS past_count,
        median(past.sale_count) OVER (PARTITION BY today.store_id, today.day) AS usual_count
    FROM daily today JOIN daily past ON past.store_id = today.store_id AND today.day - past.day BETWEEN 1 AND 28
)
SELECT store_id, day AS sale_day, sale_count, usual_count,
    CASE WHEN sale_count = 0 THEN 'missing' WHEN sale_count < usual_count THEN 'low' ELSE 'high' END AS verdict
FROM history
GROUP BY store_id, day, sale_count, usual_count
HAVING count(*) = 28 AND abs(sale_count - usual_count)
    > 3 * greatest(1.4826 * median(abs(past_count - usual_count)), sqrt(usual_count + 1))
