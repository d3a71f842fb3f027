WITH steps AS (
    SELECT *, recall_value - lag(recall_value) OVER curve AS rise,
        lag(precision_value) OVER curve AS previous
    FROM pr_curve WINDOW curve AS (PARTITION BY dataset, model ORDER BY point_no)
)
SELECT dataset, model, max(flagged) AS cases, max(flagged_frauds) AS frauds,
    sum(rise * (precision_value + previous) / 2) AS pr_auc,
    sum(rise * precision_value) AS average_precision
FROM steps GROUP BY ALL
