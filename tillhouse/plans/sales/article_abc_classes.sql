SELECT article_id, takings::DOUBLE AS revenue, revenue_rank, so_far / overall AS cumulative_share,
    CASE
        WHEN 100 * (so_far - takings) < 80 * overall THEN 'A'
        WHEN 100 * (so_far - takings) < 95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(takings) OVER ranking AS so_far,
        sum(takings) OVER () AS overall
    FROM (SELECT article_id, sum(amount) AS takings FROM sales GROUP BY 1 HAVING takings > 0)
    WINDOW ranking AS (ORDER BY takings DESC, article_id)
)
