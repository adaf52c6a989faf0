SELECT coalesce(segment, 'no_purchase') AS segment, count(*) AS member_count,
    coalesce(sum(monetary), 0)::DOUBLE AS revenue,
    count(*) / sum(count(*)) OVER () AS member_share,
    revenue / nullif(sum(sum(monetary)) OVER (), 0) AS revenue_share
FROM members LEFT JOIN (FROM scored_buyers WHERE year IS NULL) USING (member_id)
GROUP BY 1
