SELECT member_id, file_id,
    CASE WHEN changed_columns IS NULL THEN 'new' WHEN changed_columns = '' THEN 'same' ELSE 'changed' END AS outcome,
    changed_columns
FROM (
    SELECT field[1]::BIGINT AS member_id, file_id, CASE WHEN m.member_id IS NOT NULL THEN concat_ws(',',
        if(field[2]::DATE IS DISTINCT FROM registered_on, 'registered_on', NULL),
        if(field[3]::BIGINT IS DISTINCT FROM city_id, 'city_id', NULL),
        if(field[4] IS DISTINCT FROM gender, 'gender', NULL),
        if(field[5] IS DISTINCT FROM age_band, 'age_band', NULL),
        if(field[6] IS DISTINCT FROM preferred_channel, 'preferred_channel', NULL),
        if(field[7]::INT IS DISTINCT FROM is_active, 'is_active', NULL),
        if(field[8]::DATE IS DISTINCT FROM last_purchase_on, 'last_purchase_on', NULL)
    ) END AS changed_columns
    FROM last_lines LEFT JOIN members m ON m.member_id = field[1]::BIGINT
    WHERE target_table = 'members'
)
