WITH returned AS (
    FROM (
        SELECT article_id::VARCHAR AS article, store_id::VARCHAR AS store, reason, channel, status,
            quantity AS returned, refund_amount
        FROM sale_returns
    ) UNPIVOT INCLUDE NULLS (group_value FOR breakdown IN (article, store, reason, channel, status))
),
sold AS (
    FROM (SELECT article_id::VARCHAR AS article, store_id::VARCHAR AS store, quantity AS sold FROM sales)
    UNPIVOT (group_value FOR breakdown IN (article, store))
)
SELECT breakdown, group_value, count(returned) AS return_count, coalesce(sum(returned), 0)::BIGINT AS units_returned,
    coalesce(sum(refund_amount), 0)::DOUBLE AS refunds,
    coalesce(if(breakdown IN ('article', 'store'), sum(sold), any_value(all_sold)), 0)::BIGINT AS units_sold,
    if(units_sold > 0, units_returned / units_sold, NULL) AS return_rate
FROM (FROM returned UNION ALL BY NAME FROM sold), (SELECT sum(quantity) AS all_sold FROM sales)
GROUP BY 1, 2
