SELECT * EXCLUDE received_at FROM delivered_sales
