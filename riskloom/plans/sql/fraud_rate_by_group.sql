WITH texts AS (SELECT class, COLUMNS('^(country|hour_of_day|device_id)$')::TEXT FROM engineer_features)
SELECT feature, feature_value, count(*) AS transactions, sum(class)::BIGINT AS frauds,
    avg(class) AS fraud_rate
FROM texts UNPIVOT (feature_value FOR feature IN (country, hour_of_day, device_id))
GROUP BY ALL HAVING count(*) >= 50
