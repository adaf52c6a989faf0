SELECT date_trunc('month', day)::DATE AS month_start, store_id,
    count(sale_id) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    count(return_id) AS return_count, coalesce(sum(refund_amount), 0)::DOUBLE AS refunds,
    (coalesce(sum(amount), 0) - coalesce(sum(refund_amount), 0))::DOUBLE AS net_revenue,
    count(is_out) AS snapshot_count, count(*) FILTER (is_out) AS stockout_count
FROM (
    SELECT sold_on AS day, store_id, sale_id, quantity, amount FROM sales
    UNION ALL BY NAME
    SELECT returned_on AS day, store_id, return_id, refund_amount
    FROM sale_returns WHERE status IS DISTINCT FROM 'rejected'
    UNION ALL BY NAME
    SELECT snapshot_on AS day, store_id, is_out FROM stock
)
GROUP BY 1, 2
