WITH versions AS (
    SELECT sale_id, store_id, sold_on, quantity, amount, DATE '-infinity' AS run_month, NULL AS delivery FROM sales
    UNION ALL
    SELECT field[1]::BIGINT, field[3]::BIGINT, field[5]::DATE, field[7]::INT,
        field[7]::INT * field[8]::DECIMAL(28, 2) * ((100 - field[9]::DECIMAL(5, 2)) * 0.01),
        date_trunc('month', received_at)::DATE, (received_at, file_id, line_no)
    FROM well_formed_lines
    WHERE target_table = 'sale_transactions'
),
-- All sales as they stand after each run, with the sign 1, and as they stood before it, with the sign -1.
standing AS (
    SELECT runs.run_month, sign, store_id, date_trunc('month', sold_on)::DATE AS sale_month, quantity, amount
    FROM (SELECT DISTINCT run_month FROM versions WHERE isfinite(run_month)) runs,
        (VALUES (1), (-1)) signs(sign), versions
    WHERE versions.run_month < runs.run_month OR (versions.run_month = runs.run_month AND sign = 1)
    QUALIFY row_number() OVER (PARTITION BY runs.run_month, sign, sale_id ORDER BY delivery DESC NULLS LAST) = 1
)
SELECT run_month, store_id, sale_month,
    count(*) FILTER (sign = 1) AS sale_count,
    sum(if(sign = 1, quantity, 0))::BIGINT AS units,
    sum(if(sign = 1, amount, 0))::DECIMAL(38, 6) AS revenue,
    sum(sign)::BIGINT AS count_change,
    sum(sign * quantity::BIGINT)::BIGINT AS units_change,
    sum(if(sign = 1, amount, -amount))::DECIMAL(38, 6) AS revenue_change
FROM standing
GROUP BY 1, 2, 3
HAVING count_change <> 0 OR units_change <> 0 OR revenue_change <> 0
