SELECT article_id, store_id, snapshot_id, snapshot_on, in_transit, available,
    CASE WHEN is_out THEN 'out' WHEN available < min_level THEN 'low' ELSE 'ok' END AS stock_state
FROM current_stock
