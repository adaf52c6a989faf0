SELECT member_id, (DATE '2024-12-31' - last_sold_on)::INT AS recency_days, coalesce(frequency, 0) AS frequency,
    coalesce(monetary, 0)::DOUBLE AS monetary, r_score, f_score, m_score
FROM members LEFT JOIN (FROM scored_buyers WHERE year IS NULL) USING (member_id)
