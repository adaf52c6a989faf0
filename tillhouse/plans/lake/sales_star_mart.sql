SELECT sale_id, sold_on, article_id, store_id, member_id, quantity, amount::DOUBLE AS amount,
    category_l1, category_l2, category_l3, provider_id, country AS provider_country,
    store_type, s.city_id AS store_city_id, gender, age_band,
    (a.article_id IS NULL)::INT + (s.store_id IS NULL)::INT + (sales.member_id IS NOT NULL AND m.member_id IS NULL)::INT
        + (a.article_id IS NOT NULL AND p.provider_id IS NULL)::INT AS unknown_references
FROM sales
LEFT JOIN merged_articles a USING (article_id)
LEFT JOIN merged_providers p USING (provider_id)
LEFT JOIN stores s USING (store_id)
LEFT JOIN members m USING (member_id)
