WITH spans AS (
    SELECT article_id, store_id, snapshot_on AS to_on, lag(snapshot_on) OVER pair AS from_on,
        lag(on_hand::BIGINT) OVER pair - on_hand AS fall
    FROM daily_stock
    WINDOW pair AS (PARTITION BY article_id, store_id ORDER BY snapshot_on)
)
SELECT spans.article_id, spans.store_id, to_on, from_on, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    fall - units_sold AS missing_units
FROM spans
LEFT JOIN sales s ON s.article_id = spans.article_id AND s.store_id = spans.store_id AND sold_on > from_on
    AND sold_on <= to_on
GROUP BY 1, 2, 3, 4, fall
HAVING missing_units > 0
