WITH cells AS (
    SELECT * FROM (SELECT COLUMNS('day|hours|_count')::DOUBLE FROM engineer_features)
    UNPIVOT (number FOR feature IN (COLUMNS(*)))
), names AS (
    SELECT unnest(['hour_of_day', 'day_of_week', 'time_since_signup_hours',
        'user_transaction_count', 'device_transaction_count']) AS feature
)
SELECT feature, count(number) AS value_count, avg(number) AS mean, stddev_samp(number) AS std_dev,
    min(number) AS minimum, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS q2,
    quantile_cont(number, 0.75) AS q3, max(number) AS maximum
FROM names LEFT JOIN cells USING (feature) GROUP BY feature
