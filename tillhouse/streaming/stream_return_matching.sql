SELECT return_id, r.sale_id,
    CASE WHEN r.sale_id IS NULL THEN 'no_receipt' WHEN count(s.sale_id) > 0 THEN 'matched' ELSE 'unmatched' END
        AS match_state,
    min(s.sold_on) AS sold_on, max(returned_on - s.sold_on)::INT AS days_after_sale
FROM sale_returns r
LEFT JOIN sale_transactions s ON r.sale_id = s.sale_id AND returned_on - s.sold_on BETWEEN 0 AND 30
GROUP BY 1, 2
