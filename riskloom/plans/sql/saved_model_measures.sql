-- Each saved model's confusion counts, F1 and trapezoid precision-recall area on its dataset.
WITH scored AS (
    SELECT model, class, margin > 0 AS flagged, round(margin, 9) AS score FROM saved_model_scores
), points AS (
    SELECT DISTINCT model, score, avg(class) OVER curve AS p,
        sum(class) OVER curve / nullif(sum(class) OVER (PARTITION BY model), 0) AS r
    FROM scored WINDOW curve AS (PARTITION BY model ORDER BY score DESC)
), strips AS (
    SELECT model, (r - lag(r, 1, 0) OVER curve) * (p + lag(p, 1, 1) OVER curve) / 2 AS area
    FROM points WINDOW curve AS (PARTITION BY model ORDER BY score DESC)
), counts AS (
    SELECT model,
        count(*) FILTER (flagged AND class = 1) AS tp,
        count(*) FILTER (flagged AND class = 0) AS fp,
        count(*) FILTER (NOT flagged AND class = 1) AS fn,
        count(*) FILTER (NOT flagged AND class = 0) AS tn,
        if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM (SELECT DISTINCT model FROM saved_trees) LEFT JOIN scored USING (model) GROUP BY model
)
SELECT *
FROM counts LEFT JOIN (SELECT model, sum(area) AS pr_auc FROM strips GROUP BY model) USING (model)
