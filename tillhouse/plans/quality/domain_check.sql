WITH allowed (table_name, column_name, pattern) AS (
    VALUES
        ('sale_transactions', 'payment_type', 'credit_card|debit_card|cash|transfer'),
        ('sale_transactions', 'channel', 'store|online|app'),
        ('sale_transactions', 'sold_at', '([01]\d|2[0-3]):[0-5]\d'),
        ('sale_returns', 'reason', 'defect|not_as_expected|wrong_size|changed_mind|other'),
        ('sale_returns', 'channel', 'store|online'),
        ('sale_returns', 'status', 'returned|in_review|refunded|rejected'),
        ('members', 'gender', 'M|F|O'),
        ('members', 'age_band', '18-25|26-35|36-50|50\+'),
        ('members', 'preferred_channel', 'store|online|both')
),
found AS (
    SELECT 'sale_transactions' AS table_name, sale_id AS id, column_name, value
    FROM sale_transactions UNPIVOT (value FOR column_name IN (payment_type, channel, sold_at))
    UNION ALL SELECT 'sale_returns', return_id, column_name, value
    FROM sale_returns UNPIVOT (value FOR column_name IN (reason, channel, status))
    UNION ALL SELECT 'members', member_id, column_name, value
    FROM members UNPIVOT (value FOR column_name IN (gender, age_band, preferred_channel))
)
SELECT table_name, column_name, value AS bad_value, count(*) AS row_count, min(id) AS first_id
FROM found JOIN allowed USING (table_name, column_name)
GROUP BY table_name, column_name, value
HAVING NOT regexp_full_match(value, any_value(pattern))
