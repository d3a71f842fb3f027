WITH texts AS (
    SELECT source, browser, sex, hour_of_day::TEXT AS hour_of_day
    FROM typed_purchases WHERE NOT is_new
)
SELECT feature, feature_value, count(*) AS row_count,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, feature_value))::INT AS place
FROM texts UNPIVOT (feature_value FOR feature IN (source, browser, sex, hour_of_day))
GROUP BY feature, feature_value
