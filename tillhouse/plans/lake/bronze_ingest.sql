SELECT file_id, line_no, target_table, file_name, received_at, line_text, field_values,
    len(field_values) IS DISTINCT FROM width AS is_corrupt
FROM landed_fields
WHERE ordinal = 1
