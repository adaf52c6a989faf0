WITH RECURSIVE found AS (
    SELECT basket, [article_id] AS article_ids, 10::BIGINT AS basket_count FROM baskets
    UNION ALL
    SELECT basket, list_append(article_ids, article_id), count(*) OVER (PARTITION BY article_ids, article_id)
    FROM found JOIN baskets USING (basket)
    WHERE basket_count >= 10 AND article_id > article_ids[-1]
)
SELECT DISTINCT article_ids, len(article_ids)::INT AS set_size, basket_count,
    basket_count / (SELECT max(basket) FROM baskets) AS support
FROM found
WHERE basket_count >= 10 AND len(article_ids) > 1
