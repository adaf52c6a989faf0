WITH RECURSIVE holders AS (
    SELECT DISTINCT article_id, kind, if(kind = 'barcode', trim(value, ' '), lower(trim(value, ' '))) AS value
    FROM articles UNPIVOT (value FOR kind IN (barcode, description))
    WHERE trim(value, ' ') NOT IN (FROM null_spellings)
),
links AS (
    SELECT DISTINCT a.article_id AS source, b.article_id AS target FROM holders a JOIN holders b USING (kind, value)
),
reached (article_id, other) AS (
    SELECT article_id, article_id FROM articles
    UNION SELECT article_id, target FROM reached JOIN links ON other = source
)
SELECT article_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
