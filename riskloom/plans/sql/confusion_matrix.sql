SELECT dataset, model, class, prediction, sum(weight)::BIGINT AS row_count
FROM (
    SELECT dataset, model, class, prediction, 1 AS weight FROM logged_scores
    UNION ALL
    SELECT dataset, model, unnest([0, 0, 1, 1]), unnest([0, 1, 0, 1]), 0 FROM logged_scores
) GROUP BY ALL
