WITH sold AS (
    SELECT article_id, store_id, sold_on AS day, sum(quantity) AS units FROM sales WHERE year(sold_on) = 2024
    GROUP BY ALL
),
demand AS (
    SELECT article_id, store_id, count(units)::INT AS selling_days,
        avg(coalesce(units, 0)) AS mean_demand, stddev_samp(coalesce(units, 0)) AS sd_demand
    FROM (SELECT DISTINCT article_id, store_id FROM sold) CROSS JOIN (FROM calendar WHERE year(day) = 2024)
    LEFT JOIN sold USING (article_id, store_id, day)
    GROUP BY 1, 2
)
SELECT demand.*, lead_days, 1.65 * sd_demand * sqrt(lead_days) AS safety_stock,
    mean_demand * lead_days + safety_stock AS reorder_point
FROM demand
LEFT JOIN merged_articles USING (article_id)
LEFT JOIN (FROM merged_providers WHERE lead_days >= 0) USING (provider_id)
