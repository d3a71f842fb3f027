-- The values of every chart, with their feature's bins and extremes; only one chart is by class.
WITH cells AS (
    SELECT unnest(['purchase_value', 'age']) AS feature, NULL::INT AS class,
        unnest([50, 30]) AS bins, unnest([purchase_value, age]) AS number
    FROM purchases
    UNION ALL
    SELECT unnest(['time', 'hour_cycle', 'amount']), NULL, unnest([100, 48, 100]),
        unnest([time, time / 3600 % 24 + CASE WHEN time / 3600 % 24 < 0 THEN 24 ELSE 0 END, amount])
    FROM card_payments
    UNION ALL
    SELECT 'signup', class, 50, time_since_signup_hours
    FROM engineer_features WHERE time_since_signup_hours < 500
)
SELECT *, min(number) OVER chart AS lo, max(number) OVER chart AS hi
FROM cells WHERE NOT isnan(number) WINDOW chart AS (PARTITION BY feature)
