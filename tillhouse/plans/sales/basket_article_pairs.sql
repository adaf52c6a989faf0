WITH counted AS (SELECT *, count(*) OVER (PARTITION BY article_id) AS holders FROM baskets)
SELECT a.article_id AS article_a, b.article_id AS article_b, count(*) AS pair_baskets,
    a.holders AS a_baskets, b.holders AS b_baskets,
    pair_baskets / a_baskets AS confidence_a_to_b, pair_baskets / b_baskets AS confidence_b_to_a,
    pair_baskets * (SELECT max(basket) FROM baskets) / (a_baskets * b_baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.article_id < b.article_id
GROUP BY article_a, article_b, a_baskets, b_baskets
HAVING pair_baskets >= 5
