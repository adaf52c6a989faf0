SELECT coalesce(earlier.segment, 'no_purchase') AS from_segment, coalesce(later.segment, 'no_purchase') AS to_segment,
    count(*) AS member_count, count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share_of_from
FROM members
LEFT JOIN (FROM scored_buyers WHERE year = 2023) earlier USING (member_id)
LEFT JOIN (FROM scored_buyers WHERE year = 2024) later USING (member_id)
GROUP BY 1, 2
