SELECT feature, feature_value, count(*) AS row_count, avg(1 - class) AS legit_share,
    avg(class) AS fraud_share
FROM purchases UNPIVOT (feature_value FOR feature IN (source, browser)) GROUP BY ALL
