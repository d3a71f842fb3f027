SELECT count(*) AS row_count,
    (SELECT coalesce(sum(missing_count), 0) FROM missing_report WHERE table_name = 'card_payments'
        )::BIGINT AS missing_cells,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_payments)) AS repeated_rows,
    count(*) FILTER (class = 1) AS fraud_rows, 100 * avg(class) AS fraud_percent,
    median(amount) FILTER (class = 1 AND NOT isnan(amount)) AS fraud_median_amount,
    median(amount) FILTER (class = 0 AND NOT isnan(amount)) AS legit_median_amount,
    (SELECT ((floor(time / 3600) % 24 + 24) % 24)::INT AS dial FROM card_payments
        WHERE NOT isnan(time) GROUP BY dial ORDER BY count(*) DESC, dial LIMIT 1) AS busiest_hour,
    (SELECT feature FROM top_correlated_features WHERE place = 1) AS strongest_feature,
    (SELECT correlation FROM top_correlated_features WHERE place = 1) AS strongest_correlation
FROM card_payments
