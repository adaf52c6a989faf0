SELECT
    CASE grouping(gender, age_band, preferred_channel, city_id)
        WHEN 7 THEN 'gender' WHEN 11 THEN 'age_band' WHEN 3 THEN 'gender_age' WHEN 13 THEN 'preferred_channel'
        ELSE 'city'
    END AS breakdown,
    gender, age_band, preferred_channel, city_id,
    count(DISTINCT m.member_id) AS member_count, count(DISTINCT s.member_id) AS buyer_count,
    count(sale_id) AS sale_count,
    coalesce(sum(amount), 0)::DOUBLE AS revenue, revenue / nullif(buyer_count, 0) AS revenue_per_buyer
FROM members m LEFT JOIN sales s ON m.member_id = s.member_id
GROUP BY GROUPING SETS (gender, age_band, (gender, age_band), preferred_channel, city_id)
