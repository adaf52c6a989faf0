-- The terms that the definitions of the jobs share.
WITH
-- One row per id, each column taking its smallest non-null value.
sales AS (
    SELECT *, quantity * unit_price::DECIMAL(28, 2) * ((100 - discount_pct) * 0.01) AS amount
    FROM (SELECT sale_id, min(COLUMNS(* EXCLUDE sale_id)), count(*) AS source_rows FROM sale_transactions GROUP BY 1)
),
merged_articles AS (SELECT article_id, min(COLUMNS(* EXCLUDE article_id)) FROM articles GROUP BY 1),
merged_providers AS (SELECT provider_id, min(COLUMNS(* EXCLUDE provider_id)) FROM providers GROUP BY 1),

stock AS (SELECT *, on_hand::BIGINT - reserved AS available, available <= 0 AS is_out FROM stock_snapshots),
daily_stock AS (
    FROM stock QUALIFY row_number() OVER (PARTITION BY article_id, store_id, snapshot_on ORDER BY snapshot_id DESC) = 1
),
current_stock AS (
    SELECT *, count(*) OVER (PARTITION BY article_id, store_id) AS snapshot_count
    FROM stock
    WHERE snapshot_on <= DATE '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY article_id, store_id ORDER BY snapshot_on DESC, snapshot_id DESC) = 1
),
calendar AS (SELECT range::DATE AS day FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
-- Every pair on every day, with its latest snapshot by then.
stock_days AS (
    SELECT days.*, snapshot_on, on_hand, is_out
    FROM (FROM (SELECT DISTINCT article_id, store_id FROM stock), calendar) days
    ASOF JOIN daily_stock s ON days.article_id = s.article_id AND days.store_id = s.store_id AND day >= snapshot_on
),
baskets AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY member_id, store_id, sold_on, sold_at) AS basket, article_id
    FROM sales
    WHERE member_id IS NOT NULL AND sold_at IS NOT NULL
),

-- The buyers of each year and, with a null year, of both together.
scored_buyers AS (
    SELECT
        *,
        ntile(5) OVER (PARTITION BY year ORDER BY last_sold_on, member_id)::INT AS r_score,
        ntile(5) OVER (PARTITION BY year ORDER BY frequency, member_id)::INT AS f_score,
        ntile(5) OVER (PARTITION BY year ORDER BY monetary, member_id)::INT AS m_score,
        CASE
            WHEN least(r_score, f_score, m_score) >= 4 THEN 'champion'
            WHEN f_score >= 4 THEN 'loyal'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk'
            WHEN r_score <= 2 THEN 'lost'
            ELSE 'regular'
        END AS segment
    FROM (
        SELECT member_id, year, max(sold_on) AS last_sold_on, count(*) AS frequency, sum(amount) AS monetary
        FROM (SELECT *, year(sold_on) AS year FROM sales) SEMI JOIN members USING (member_id)
        WHERE year IN (2023, 2024)
        GROUP BY member_id, ROLLUP (year)
    )
),

-- Every cell of the seven tables as text, and their columns.
cells AS (
    FROM (SELECT 'providers' AS table_name, COLUMNS(*)::VARCHAR FROM providers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE table_name))
    UNION ALL FROM (SELECT 'stores' AS table_name, COLUMNS(*)::VARCHAR FROM stores)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE table_name))
    UNION ALL FROM (SELECT 'articles' AS table_name, COLUMNS(*)::VARCHAR FROM articles)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE table_name))
    UNION ALL FROM (SELECT 'members' AS table_name, COLUMNS(*)::VARCHAR FROM members)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE table_name))
    UNION ALL FROM (SELECT 'sale_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM sale_transactions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE table_name))
    UNION ALL FROM (SELECT 'stock_snapshots' AS table_name, COLUMNS(*)::VARCHAR FROM stock_snapshots)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE table_name))
    UNION ALL FROM (SELECT 'sale_returns' AS table_name, COLUMNS(*)::VARCHAR FROM sale_returns)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE table_name))
),
model_columns AS (
    SELECT table_name, name AS column_name, (cid + 1)::INT AS ordinal, type AS column_type,
        count(*) OVER (PARTITION BY table_name)::INT AS width,
        type = 'VARCHAR' OR name IN optional AS may_be_null
    FROM (
        SELECT 'providers' AS table_name, ['lead_days', 'quality_score'] AS optional, *
        FROM pragma_table_info('providers')
        UNION ALL SELECT 'stores', ['floor_m2'], * FROM pragma_table_info('stores')
        UNION ALL SELECT 'articles', ['weight_kg'], * FROM pragma_table_info('articles')
        UNION ALL SELECT 'members', ['last_purchase_on'], * FROM pragma_table_info('members')
        UNION ALL SELECT 'sale_transactions', ['member_id'], * FROM pragma_table_info('sale_transactions')
        UNION ALL SELECT 'stock_snapshots', ['min_level', 'max_level'], * FROM pragma_table_info('stock_snapshots')
        UNION ALL SELECT 'sale_returns', ['sale_id', 'refund_amount'], * FROM pragma_table_info('sale_returns')
    )
),

null_spellings AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A']) AS spelling
),
-- The data lines for the seven tables. Their field values are null if the quoting is broken.
data_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
        if(field[1] = '"', replace(field[2:-3], '""', '"'), left(field, -1))
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),')
    ] END AS field_values
    FROM landing_lines JOIN landing_files USING (file_id)
    WHERE line_no > 1 AND line_text <> '' AND target_table IN (SELECT table_name FROM model_columns)
),
landed_fields AS (
    SELECT *, if(field_values[ordinal] IN (FROM null_spellings), NULL, field_values[ordinal]) AS value
    FROM data_lines JOIN model_columns ON table_name = target_table
),
checked_fields AS (
    SELECT *, CASE
        WHEN value IS NULL THEN may_be_null
        WHEN column_type = 'VARCHAR' THEN true
        WHEN column_type = 'BIGINT' THEN value SIMILAR TO '-?\d+' AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN column_type = 'INTEGER' THEN value SIMILAR TO '-?\d+' AND try_cast(value AS INT) IS NOT NULL
        WHEN column_type = 'DOUBLE' THEN value SIMILAR TO '-?\d+(\.\d+)?'
            AND isfinite(try_cast(value AS DOUBLE)) IS TRUE
        WHEN column_type = 'DECIMAL(18,2)' THEN value SIMILAR TO '-?0*\d{1,16}(\.\d\d?)?'
        WHEN column_type = 'DECIMAL(5,2)' THEN value SIMILAR TO '-?0*\d{1,3}(\.\d\d?)?'
        WHEN column_type = 'DATE' THEN len(value) = 10 AND try_cast(value AS DATE)::VARCHAR IS NOT DISTINCT FROM value
        ELSE len(value) = 19 AND try_cast(value AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM value
    END AS fits
    FROM landed_fields
),
-- Each data line with its values and its first defect, null if it is well formed.
checked_lines AS (
    SELECT target_table, received_at, file_id, line_no, list(value ORDER BY ordinal) AS field, CASE
        WHEN bool_or(field_values IS NULL) THEN 'unreadable'
        WHEN bool_or(len(field_values) <> width) THEN 'wrong_field_count'
        ELSE arg_min(if(value IS NULL, 'missing_', 'bad_') || column_name, ordinal) FILTER (NOT fits)
    END AS defect
    FROM checked_fields
    GROUP BY 1, 2, 3, 4
),
well_formed_lines AS (FROM checked_lines WHERE defect IS NULL),
-- The last well-formed line for each id of each table.
last_lines AS (
    SELECT *, count(*) OVER record AS versions
    FROM well_formed_lines
    WINDOW record AS (PARTITION BY target_table, field[1]::BIGINT)
    QUALIFY row_number() OVER (record ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
),
delivered_sales AS (
    SELECT field[1]::BIGINT AS sale_id, field[2]::BIGINT AS member_id, field[3]::BIGINT AS store_id,
        field[4]::BIGINT AS article_id, field[5]::DATE AS sold_on, field[6] AS sold_at, field[7]::INT AS quantity,
        field[8]::DECIMAL(18, 2) AS unit_price, field[9]::DECIMAL(5, 2) AS discount_pct, field[10] AS payment_type,
        field[11] AS channel, received_at, file_id, line_no, versions
    FROM last_lines
    WHERE target_table = 'sale_transactions'
)
