WITH bands AS (
    SELECT dataset, model, least(floor(score * 10), 9)::INT AS band_no, count(*) AS cases,
        sum(class)::BIGINT AS frauds, avg(score) AS mean_score, avg(class) AS fraud_rate
    FROM logged_scores GROUP BY ALL
)
SELECT *,
    sum(cases * abs(mean_score - fraud_rate)) OVER own / sum(cases) OVER own AS calibration_error
FROM bands WINDOW own AS (PARTITION BY dataset, model)
