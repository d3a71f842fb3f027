-- The box statistics of both datasets.
WITH purchase_cells AS (
    SELECT * FROM (
        SELECT class, COLUMNS('value|age|hours|_count')::DOUBLE FROM engineer_features
    ) UNPIVOT (number FOR feature IN (COLUMNS(* EXCLUDE (class))))
), cells AS (
    SELECT 'ecommerce' AS dataset, feature, class, number FROM purchase_cells
    WHERE CASE feature
        WHEN 'time_since_signup_hours' THEN number < 1000
        WHEN 'device_transaction_count' THEN number < 30
        WHEN 'user_transaction_count' THEN number < 10
        ELSE true END
    UNION ALL
    SELECT 'card', feature, class, number FROM card_values WHERE feature SIMILAR TO 'amount|v[1-8]'
), boxes AS (
    SELECT feature, class, count(*) AS value_count, quantile_cont(number, 0.25) AS q1,
        quantile_cont(number, 0.5) AS q2, quantile_cont(number, 0.75) AS q3
    FROM cells GROUP BY ALL
), judged AS (
    SELECT *, q1 - 1.5 * (q3 - q1) - number > 1e-9 AS is_low,
        number - (q3 + 1.5 * (q3 - q1)) > 1e-9 AS is_high
    FROM cells JOIN boxes USING (feature, class)
)
SELECT dataset, feature, class, value_count, q1, q2, q3,
    min(if(is_low OR is_high, q1, least(q1, number))) AS whisker_low,
    max(if(is_low OR is_high, q3, greatest(q3, number))) AS whisker_high,
    count(*) FILTER (is_low) AS low_outliers, count(*) FILTER (is_high) AS high_outliers
FROM judged GROUP BY ALL
