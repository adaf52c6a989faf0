WITH fences AS (
    SELECT article_id,
        quantile_cont(unit_price::DECIMAL(28, 4), 0.25) AS q1, quantile_cont(unit_price::DECIMAL(28, 4), 0.75) AS q3,
        q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
    FROM sales GROUP BY 1
)
SELECT sale_id, article_id, unit_price, low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence,
    if(unit_price < low, 'low', 'high') AS outlier_side
FROM sales JOIN fences USING (article_id)
WHERE unit_price < low OR unit_price > high
