SELECT 'hour_of_day' AS feature, hour(purchase_time)::INT AS feature_value, class,
    NULL::TEXT AS day_name, count(*) AS row_count
FROM clean_transactions WHERE purchase_time IS NOT NULL GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'day_of_week', (isodow(purchase_time) - 1)::INT, class, strftime(purchase_time, '%a'),
    count(*)
FROM clean_transactions WHERE purchase_time IS NOT NULL GROUP BY 1, 2, 3, 4
