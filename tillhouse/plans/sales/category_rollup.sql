WITH nodes AS (
    SELECT (3 - bit_count(grouping(category_l1, category_l2, category_l3)))::INT AS depth,
        category_l1, category_l2, category_l3, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
        sum(amount)::DOUBLE AS revenue, count(DISTINCT article_id) AS article_count
    FROM sales LEFT JOIN merged_articles USING (article_id)
    GROUP BY ROLLUP (category_l1, category_l2, category_l3)
    HAVING count(*) > 0
),
paths AS (SELECT *, [category_l1, category_l2, category_l3][1:depth]::VARCHAR AS path FROM nodes)
SELECT node.*, node.revenue / nullif(parent.revenue, 0) AS parent_share
FROM nodes node
LEFT JOIN paths parent ON parent.depth = node.depth - 1
    AND parent.path = [node.category_l1, node.category_l2][1:node.depth - 1]::VARCHAR
