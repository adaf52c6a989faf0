WITH sightings AS (
    SELECT article_id, list_price, is_active, NULL::TIMESTAMP AS valid_from FROM merged_articles
    UNION ALL
    SELECT field[1]::BIGINT, field[8]::DECIMAL(18, 2), field[11]::INT, received_at
    FROM well_formed_lines
    WHERE target_table = 'articles'
    QUALIFY row_number() OVER (PARTITION BY field[1]::BIGINT, received_at ORDER BY file_id DESC, line_no DESC) = 1
),
changes AS (
    FROM sightings
    QUALIFY (list_price, is_active)
        IS DISTINCT FROM lag((list_price, is_active)) OVER (PARTITION BY article_id ORDER BY valid_from NULLS FIRST)
)
SELECT article_id, row_number() OVER history::INT AS version_no, list_price, is_active, valid_from,
    lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY article_id ORDER BY valid_from NULLS FIRST)
