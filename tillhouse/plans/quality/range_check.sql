-- Dates are compared as the number yyyymmdd.
WITH rules (table_name, column_name, low, high) AS (
    VALUES
        ('providers', 'lead_days', 1, 29),
        ('providers', 'quality_score', 3, 5),
        ('articles', 'list_price', 100, 50000),
        ('articles', 'weight_kg', 0.1, 100),
        ('sale_transactions', 'quantity', 1, 99),
        ('sale_transactions', 'unit_price', 100, 10000),
        ('sale_transactions', 'discount_pct', 0, 20),
        ('sale_transactions', 'sold_on', 20230101, 20241231),
        ('stock_snapshots', 'on_hand', 0, 499),
        ('stock_snapshots', 'snapshot_on', 20230101, 20241231),
        ('sale_returns', 'quantity', 1, 19),
        ('sale_returns', 'returned_on', 20230101, 20241231)
)
SELECT table_name, column_name, count(number) AS checked_count,
    count(*) FILTER (number < low) AS below_count, count(*) FILTER (number > high) AS above_count,
    (below_count + above_count) / nullif(checked_count, 0) AS failure_rate
FROM (
    SELECT *, nullif(if(ends_with(column_name, '_on'), replace(value, '-', ''), value)::DOUBLE, 'NaN') AS number
    FROM rules LEFT JOIN cells USING (table_name, column_name)
)
GROUP BY 1, 2
