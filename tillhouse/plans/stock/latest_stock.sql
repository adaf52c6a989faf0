SELECT article_id, store_id, snapshot_id, snapshot_on, on_hand, in_transit, reserved, min_level, max_level,
    (DATE '2024-12-31' - snapshot_on)::INT AS age_days, snapshot_count
FROM current_stock
