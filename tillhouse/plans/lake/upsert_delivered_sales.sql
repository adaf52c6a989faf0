SELECT * EXCLUDE (amount, source_rows), 'kept' AS row_origin FROM sales ANTI JOIN delivered_sales USING (sale_id)
UNION ALL
SELECT * EXCLUDE (received_at, file_id, line_no, versions),
    if(sale_id IN (SELECT sale_id FROM sales), 'updated', 'inserted')
FROM delivered_sales
