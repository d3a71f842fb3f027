WITH points AS (
    SELECT DISTINCT dataset, model, dense_rank() OVER falling AS point_no, score AS threshold,
        count(*) OVER falling AS flagged, (sum(class) OVER falling)::BIGINT AS flagged_frauds,
        sum(class) OVER (PARTITION BY dataset, model) AS frauds
    FROM logged_scores WINDOW falling AS (PARTITION BY dataset, model ORDER BY score DESC)
)
SELECT * EXCLUDE (frauds), flagged_frauds / flagged AS precision_value,
    flagged_frauds / nullif(frauds, 0) AS recall_value
FROM points
UNION ALL
SELECT DISTINCT dataset, model, 0, NULL, 0, 0, 1, 0 FROM logged_scores
