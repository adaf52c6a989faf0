WITH lapsed AS (
    SELECT member_id::VARCHAR AS named
    FROM members ANTI JOIN (FROM sale_transactions WHERE sold_on >= DATE '2024-01-01') USING (member_id)
    WHERE is_active = 0
),
stored AS (
    SELECT 'members' AS table_name, registered_on AS day, member_id::VARCHAR AS named FROM members
    UNION ALL
    SELECT 'sale_transactions', sold_on, member_id::VARCHAR FROM sale_transactions
    UNION ALL
    SELECT 'landing_lines', received_at::DATE, string_split(replace(line_text, '"', ''), ',')[
        CASE target_table WHEN 'members' THEN 1 WHEN 'sale_transactions' THEN 2 END
    ]
    FROM landing_lines JOIN landing_files USING (file_id)
)
SELECT table_name, date_trunc('month', day)::DATE AS month_start,
    count(*) AS rows_before, count(lapsed.named) AS rows_erased,
    rows_before - if(table_name = 'sale_transactions', 0, rows_erased) AS rows_after,
    if(table_name = 'landing_lines', NULL, count(DISTINCT stored.named) FILTER (lapsed.named IS NULL)) AS members_after
FROM stored LEFT JOIN lapsed ON stored.named = lapsed.named
GROUP BY 1, 2
