WITH received AS (
    SELECT file_id, count(*) FILTER (line_no > 1 AND line_text <> '') AS lines FROM landing_lines GROUP BY 1
),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS arrival FROM landing_files
)
SELECT file_id, target_table, expected_rows, coalesce(lines, 0) AS actual_rows,
    CASE
        WHEN arrival IS NULL THEN 'unlisted'
        WHEN lines IS NULL THEN 'missing'
        WHEN lines = expected_rows THEN 'exact'
        WHEN 100 * abs(lines::HUGEINT - expected_rows) <= expected_rows THEN 'within_tolerance'
        ELSE 'difference'
    END AS status,
    coalesce(arrival > 1, false) AS is_resend
FROM listed FULL JOIN received USING (file_id)
