WITH checked AS (
    SELECT *,
        (provider IS NULL OR provider IN (SELECT provider_id FROM providers))
        AND (store IS NULL OR store IN (SELECT store_id FROM stores))
        AND (article IS NULL OR article IN (SELECT article_id FROM articles))
        AND (member IS NULL OR member IN (SELECT member_id FROM members))
        AND (sale IS NULL OR sale IN (SELECT sale_id FROM sales)) AS is_sound
    FROM (
        SELECT 'providers' AS table_name FROM merged_providers
        UNION ALL BY NAME SELECT 'stores' AS table_name FROM stores
        UNION ALL BY NAME SELECT 'articles' AS table_name, provider_id AS provider FROM merged_articles
        UNION ALL BY NAME SELECT 'members' AS table_name FROM members
        UNION ALL BY NAME
        SELECT 'sale_transactions' AS table_name, store_id AS store, article_id AS article, member_id AS member
        FROM sales
        UNION ALL BY NAME
        SELECT 'stock_snapshots' AS table_name, store_id AS store, article_id AS article, snapshot_on, snapshot_id,
            is_out
        FROM stock
        UNION ALL BY NAME
        SELECT 'sale_returns' AS table_name, store_id AS store, article_id AS article, sale_id AS sale FROM sale_returns
    )
),
names AS (SELECT table_name, column_name FROM model_columns WHERE ordinal = 1)
SELECT 'bronze' AS lake_zone, table_name, count(value) AS row_count
FROM names LEFT JOIN cells USING (table_name, column_name) GROUP BY 2
UNION ALL SELECT 'silver', table_name, count(*) FILTER (is_sound) FROM names LEFT JOIN checked USING (table_name)
GROUP BY 2
UNION ALL
SELECT 'quarantine', table_name, count(*) FILTER (NOT is_sound) FROM names LEFT JOIN checked USING (table_name)
GROUP BY 2
UNION ALL SELECT 'gold', 'member_rfm', count(DISTINCT member) FROM checked WHERE is_sound
UNION ALL SELECT 'gold', 'current_stockouts', count(*) FILTER (is_out) FROM (
    FROM checked WHERE is_sound AND table_name = 'stock_snapshots'
    QUALIFY row_number() OVER (PARTITION BY article, store ORDER BY snapshot_on DESC, snapshot_id DESC) = 1
)
