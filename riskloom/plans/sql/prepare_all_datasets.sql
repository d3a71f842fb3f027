SELECT 'ecommerce' AS dataset, (SELECT count(*) FROM purchases) AS raw_rows,
    (SELECT count(*) FROM purchases) - count(*) AS repeats_dropped, count(*) AS written_rows,
    count(*) FILTER (class = 1) AS fraud_rows, coalesce(max(feature_count), 7) AS feature_count,
    (SELECT country FROM top_risky_countries WHERE place = 1) AS riskiest_country
FROM prepare_ecommerce
UNION ALL
SELECT 'card', (SELECT count(*) FROM card_payments),
    (SELECT count(*) FROM card_payments) - count(*), count(*), count(*) FILTER (class = 1), 30, NULL
FROM prepare_card
