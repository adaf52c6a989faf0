WITH counts AS (
    SELECT *, lag(snapshot_on) OVER pair AS day_before, lead(snapshot_on) OVER pair AS day_after,
        row_number() OVER pair
            - row_number() OVER (PARTITION BY article_id, store_id, in_transit ORDER BY snapshot_on) AS stretch
    FROM daily_stock
    WHERE snapshot_on BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
    WINDOW pair AS (PARTITION BY article_id, store_id ORDER BY snapshot_on)
),
shipments AS (
    SELECT article_id, store_id, min(snapshot_on) AS first_seen_on, max(snapshot_on) AS last_seen_on,
        in_transit AS units, first(day_before ORDER BY snapshot_on) AS ordered_after,
        last(day_after ORDER BY snapshot_on) AS received_by
    FROM counts
    WHERE in_transit > 0
    GROUP BY article_id, store_id, in_transit, stretch
)
SELECT shipments.*, provider_id, lead_days, CASE
    WHEN lead_days IS NULL OR lead_days < 1 THEN 'no_lead_time'
    WHEN last_seen_on - first_seen_on >= lead_days THEN 'late'
    WHEN received_by - ordered_after <= lead_days::BIGINT + 1 THEN 'on_time'
    ELSE 'unsure'
END AS verdict
FROM shipments LEFT JOIN merged_articles USING (article_id) LEFT JOIN merged_providers USING (provider_id)
