WITH member_months AS (
    SELECT member_id, date_trunc('month', registered_on)::DATE AS cohort_month, day AS month
    FROM members JOIN calendar ON dayofmonth(day) = 1 AND day >= date_trunc('month', registered_on)
    WHERE year(registered_on) IN (2023, 2024)
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_offset,
    count(DISTINCT m.member_id) AS cohort_size, count(DISTINCT s.member_id) AS active_members,
    active_members / cohort_size AS retention, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM member_months m LEFT JOIN sales s ON m.member_id = s.member_id AND date_trunc('month', sold_on) = month
GROUP BY 1, 2
