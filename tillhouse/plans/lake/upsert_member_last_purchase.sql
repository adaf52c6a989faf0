WITH bought AS (
    SELECT member_id, max(sold_on) AS last_sold_on FROM sales
    WHERE member_id IS NOT NULL AND sold_on <= DATE '2024-12-31' GROUP BY 1
),
merged AS (
    SELECT *, greatest(last_sold_on, if(last_purchase_on <= DATE '2024-12-31', last_purchase_on, NULL)) AS latest
    FROM members FULL JOIN bought USING (member_id)
)
SELECT member_id, registered_on, latest AS last_purchase_on,
    CASE
        WHEN registered_on IS NULL THEN 'inserted'
        WHEN latest IS DISTINCT FROM merged.last_purchase_on THEN 'updated'
        ELSE 'unchanged'
    END AS row_action
FROM merged
