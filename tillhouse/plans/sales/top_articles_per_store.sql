SELECT store_id, date_trunc('month', sold_on)::DATE AS month_start,
    row_number() OVER (store_month ORDER BY sum(amount) DESC, article_id)::INT AS revenue_rank,
    article_id, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
    revenue / nullif(greatest(sum(sum(amount)) OVER store_month, 0), 0) AS revenue_share
FROM sales
GROUP BY store_id, month_start, article_id
WINDOW store_month AS (PARTITION BY store_id, month_start)
QUALIFY revenue_rank <= 10
