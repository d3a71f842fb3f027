WITH candidates AS (
    SELECT dataset, model, threshold, flagged_frauds AS tp, flagged - tp AS fp, frauds - tp AS fn,
        2 * tp / (2 * tp + fp + fn) AS f1
    FROM pr_curve JOIN pr_areas USING (dataset, model) WHERE point_no > 0 AND frauds > 0
)
SELECT c.*, m.f1 AS default_f1
FROM candidates c JOIN model_comparison m USING (dataset, model)
QUALIFY row_number() OVER (PARTITION BY dataset, model ORDER BY c.f1 DESC, threshold DESC) = 1
