WITH RECURSIVE weekly AS MATERIALIZED (
    SELECT article_id, store_id, date_trunc('week', sold_on)::DATE AS week, sum(quantity)::DOUBLE AS units
    FROM sales WHERE sold_on BETWEEN DATE '2023-01-02' AND DATE '2024-12-29' GROUP BY ALL
),
steps AS (
    SELECT article_id, store_id, min(week) AS first_week, min(week) AS week, 1 AS week_count,
        arg_min(units, week) AS level, 0::DOUBLE AS errors
    FROM weekly GROUP BY 1, 2
    UNION ALL
    SELECT s.article_id, s.store_id, first_week, s.week + 7, week_count + 1,
        level + 0.2 * (coalesce(units, 0) - level), errors + abs(coalesce(units, 0) - level)
    FROM steps s LEFT JOIN weekly w ON w.article_id = s.article_id AND w.store_id = s.store_id AND w.week = s.week + 7
    WHERE s.week < DATE '2024-12-23'
)
SELECT article_id, store_id, first_week, week_count, level AS forecast_units,
    errors / nullif(week_count - 1, 0) AS mean_abs_error
FROM steps
WHERE week = DATE '2024-12-23'
