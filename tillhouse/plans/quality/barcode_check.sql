SELECT article_id, barcode,
    CASE WHEN barcode SIMILAR TO '\d{13}' THEN
        (10 - list_sum([barcode[i]::INT * if(i % 2 = 1, 1, 3) FOR i IN range(1, 13)]) % 10) % 10
    END::INT AS expected_digit,
    CASE
        WHEN barcode IS NULL THEN 'missing'
        WHEN expected_digit IS NULL THEN 'bad_format'
        WHEN barcode[13] <> expected_digit::VARCHAR THEN 'bad_check_digit'
        ELSE 'valid'
    END AS verdict,
    greatest(count(barcode) OVER (PARTITION BY barcode) - 1, 0) AS shared_with
FROM merged_articles
