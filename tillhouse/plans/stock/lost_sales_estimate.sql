SELECT article_id, store_id,
    count(DISTINCT day) FILTER (is_out)::INT AS out_days, count(DISTINCT day) FILTER (NOT is_out)::INT AS stocked_days,
    coalesce(sum(quantity) FILTER (NOT is_out), 0)::BIGINT AS stocked_units,
    stocked_units * out_days / stocked_days AS lost_units,
    coalesce(sum(amount) FILTER (NOT is_out), 0)::DOUBLE * out_days / stocked_days AS lost_revenue
FROM stock_days LEFT JOIN (SELECT *, sold_on AS day FROM sales) USING (article_id, store_id, day)
GROUP BY 1, 2
HAVING out_days > 0 AND stocked_days > 0
