SELECT snapshot_id, article_id, store_id, snapshot_on, if(is_out, 'out', 'restocked') AS alert_type, available
FROM stock
QUALIFY is_out <> lag(is_out, 1, false) OVER (PARTITION BY article_id, store_id ORDER BY snapshot_on, snapshot_id)
