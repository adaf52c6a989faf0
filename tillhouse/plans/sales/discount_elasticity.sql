SELECT article_id, count(*) AS sale_count,
    if(min(y) = max(y), 0, regr_slope(y, x)) AS elasticity,
    if(min(y) = max(y), min(y), regr_intercept(y, x)) AS intercept,
    if(min(y) = max(y), NULL, corr(y, x) ** 2) AS r_squared
FROM (
    SELECT article_id, ln(1 - discount_pct / 100) AS x, ln(quantity) AS y
    FROM sales WHERE quantity BETWEEN 1 AND 99 AND discount_pct BETWEEN 0 AND 20
)
GROUP BY 1
HAVING count(*) >= 30 AND count(DISTINCT x) > 1
