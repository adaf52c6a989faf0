WITH queues AS (
    SELECT *, sum(units) OVER (PARTITION BY article_id, gives ORDER BY units DESC, store_id) AS through
    FROM (
        SELECT article_id, store_id, available > min_level AS gives,
            if(gives, available - min_level, min_level - available - in_transit) AS units
        FROM current_stock SEMI JOIN (FROM stores WHERE is_active = 1) USING (store_id)
    )
    WHERE units > 0
),
overlap AS (
    SELECT article_id, giver.store_id AS from_store_id, taker.store_id AS to_store_id,
        (least(giver.through, taker.through) - greatest(giver.through - giver.units,
            taker.through - taker.units))::BIGINT
            AS units
    FROM queues giver JOIN queues taker USING (article_id)
    WHERE giver.gives AND NOT taker.gives
)
FROM overlap WHERE units > 0
