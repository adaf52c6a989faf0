SELECT target_table, defect, count(*) AS line_count, count(DISTINCT file_id) AS file_count,
    min(file_id) AS example_file_id, first(line_no ORDER BY file_id, line_no) AS example_line_no,
    count(*) / sum(count(*)) OVER (PARTITION BY target_table) AS line_share
FROM checked_lines
GROUP BY 1, 2
QUALIFY defect IS NOT NULL
