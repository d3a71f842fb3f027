SELECT country, count(*) AS transactions, sum(class)::BIGINT AS frauds,
    CASE WHEN count(*) >= 50 THEN avg(class) END AS fraud_rate
FROM engineer_features GROUP BY country
