SELECT (place - 1) // 10000 + 1 AS batch_no, min(sale_id) AS first_sale_id, max(sale_id) AS last_sale_id,
    count(*) AS row_count, max(place) AS rows_so_far,
    100 * max(place) / (SELECT count(*) FROM sale_transactions) AS percent_done
FROM (SELECT sale_id, row_number() OVER (ORDER BY sale_id) AS place FROM sale_transactions)
GROUP BY 1
