SELECT store_id, isodow(sold_on)::INT AS day_of_week,
    CASE WHEN sold_at SIMILAR TO '([01]\d|2[0-3]):[0-5]\d' THEN sold_at[1:2]::INT END AS hour_of_day,
    count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS store_share
FROM sales
GROUP BY 1, 2, 3
