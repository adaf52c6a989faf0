SELECT file_id, d.target_table, count(*) AS data_lines, count(*) - count(field) AS bad_lines,
    max(line_no) AS last_line_no, count(*) >= any_value(expected_rows) AS is_complete
FROM data_lines d LEFT JOIN well_formed_lines USING (file_id, line_no)
GROUP BY 1, 2
