SELECT arg_min(snapshot_id, place) AS first_snapshot_id, article_id, store_id,
    min(snapshot_on) AS start_on, max(snapshot_on) AS end_on, count(*) AS observations,
    arg_max_null(next_on, place) AS restocked_on, (restocked_on - start_on)::INT AS days_out
FROM (
    SELECT *, row_number() OVER pair AS place, lead(snapshot_on) OVER pair AS next_on,
        row_number() OVER (PARTITION BY article_id, store_id, is_out ORDER BY snapshot_on, snapshot_id)
            AS place_in_state
    FROM stock
    WINDOW pair AS (PARTITION BY article_id, store_id ORDER BY snapshot_on, snapshot_id)
)
WHERE is_out
GROUP BY article_id, store_id, place - place_in_state
