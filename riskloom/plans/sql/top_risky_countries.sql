SELECT (row_number() OVER (ORDER BY sum(class) / count(*) DESC, country))::INT AS place, country,
    count(*) AS transactions, sum(class)::BIGINT AS frauds,
    round_even(sum(class) / count(*) * 10000, 0) / 10000 AS fraud_rate
FROM engineer_features GROUP BY country HAVING count(*) >= 50 QUALIFY place <= 10
