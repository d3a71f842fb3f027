WITH delivered AS (
    SELECT *, CASE WHEN time_since_signup_hours < 1000 THEN time_since_signup_hours END AS hours
    FROM typed_purchases WHERE NOT is_new
)
SELECT count(*) AS row_count,
    (SELECT coalesce(sum(missing_count), 0) FROM missing_report WHERE table_name = 'purchases'
        )::BIGINT AS missing_cells,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS repeated_rows,
    count(*) FILTER (class = 1) AS fraud_rows, 100 * avg(class) AS fraud_percent,
    count(DISTINCT country) AS countries,
    (SELECT country FROM top_countries_by_volume WHERE place = 1) AS busiest_country,
    (SELECT country FROM delivered GROUP BY country HAVING count(*) >= 50
        ORDER BY sum(class) / count(*) DESC, country LIMIT 1) AS riskiest_country,
    median(hours) FILTER (class = 1) AS fraud_median_hours,
    median(hours) FILTER (class = 0) AS legit_median_hours
FROM delivered
