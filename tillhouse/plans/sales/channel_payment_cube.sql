SELECT grouping(channel) = 1 AS all_channels, grouping(payment_type) = 1 AS all_payments, channel, payment_type,
    count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
    sum(quantity * unit_price::DECIMAL(28, 2) - amount)::DOUBLE AS discount_given,
    count(DISTINCT member_id) AS member_count
FROM sales
GROUP BY CUBE (channel, payment_type)
HAVING count(*) > 0
