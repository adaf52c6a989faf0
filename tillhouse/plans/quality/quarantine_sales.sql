SELECT sale_id, [rule FOR rule IN checks IF rule IS NOT NULL] AS failed_rules,
    if(len(failed_rules) = 0, 'clean', 'quarantine') AS destination
FROM (
    SELECT sale_id, [
        if(sold_on NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31', 'bad_date', NULL),
        if(discount_pct NOT BETWEEN 0 AND 20, 'bad_discount', NULL),
        if(unit_price NOT BETWEEN 100 AND 10000, 'bad_price', NULL),
        if(quantity NOT BETWEEN 1 AND 99, 'bad_quantity', NULL),
        if(sold_at NOT SIMILAR TO '([01]\d|2[0-3]):[0-5]\d', 'bad_time', NULL),
        if(article_id NOT IN (SELECT article_id FROM articles), 'unknown_article', NULL),
        if(member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members), 'unknown_member', NULL),
        if(store_id NOT IN (SELECT store_id FROM stores), 'unknown_store', NULL)
    ] AS checks
    FROM sales
)
