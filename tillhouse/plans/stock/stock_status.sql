SELECT snapshot_id, article_id, store_id, snapshot_on, available, available + in_transit AS projected, is_out,
    (available < min_level) IS TRUE AS below_min, (available > max_level) IS TRUE AS over_max,
    if(below_min AND max_level IS NOT NULL, greatest(max_level - projected, 0), 0) AS suggested_order
FROM stock
