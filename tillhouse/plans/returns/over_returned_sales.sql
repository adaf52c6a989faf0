SELECT sale_id, member_id, s.quantity AS units_sold, count(*) AS return_count,
    sum(r.quantity)::BIGINT AS units_returned,
    first(return_id ORDER BY returned_on, return_id) FILTER (so_far > s.quantity) AS first_excess_return_id,
    min(returned_on) FILTER (so_far > s.quantity) AS first_excess_on
FROM (
    SELECT *, sum(quantity) OVER (PARTITION BY sale_id ORDER BY returned_on, return_id) AS so_far
    FROM sale_returns WHERE status IS DISTINCT FROM 'rejected'
) r JOIN sales s USING (sale_id)
GROUP BY 1, 2, 3
HAVING first_excess_on IS NOT NULL
