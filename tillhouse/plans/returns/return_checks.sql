SELECT return_id, r.sale_id,
    CASE WHEN r.sale_id IS NULL THEN 'no_receipt' WHEN s.sale_id IS NULL THEN 'orphan' ELSE 'linked' END AS link_state,
    (returned_on - sold_on)::INT AS days_after_sale, returned_on < sold_on AS before_sale,
    r.article_id <> s.article_id AS wrong_article, r.store_id <> s.store_id AS wrong_store,
    r.quantity > s.quantity AS over_quantity,
    CASE WHEN link_state = 'linked' THEN coalesce(refund_amount - amount > 0.01, false) END AS over_refund
FROM sale_returns r LEFT JOIN sales s ON r.sale_id = s.sale_id
