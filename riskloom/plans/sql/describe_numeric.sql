WITH cells AS (
    SELECT 'purchases' AS table_name, unnest(['purchase_value', 'age', 'class']) AS column_name,
        unnest([if(isnan(purchase_value), NULL, purchase_value), age, class]) AS number
    FROM purchases
    UNION ALL SELECT 'card_payments', feature, number FROM card_values
    UNION ALL SELECT 'card_payments', 'class', class FROM card_payments
)
SELECT table_name, column_name, count(number) AS value_count, avg(number) AS mean,
    stddev_samp(number) AS std_dev, min(number) AS minimum, quantile_cont(number, 0.25) AS q1,
    quantile_cont(number, 0.5) AS q2, quantile_cont(number, 0.75) AS q3, max(number) AS maximum
FROM table_overview LEFT JOIN cells USING (table_name, column_name)
WHERE data_type IN ('int', 'double') GROUP BY ALL
