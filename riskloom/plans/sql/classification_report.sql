WITH counts AS (
    SELECT dataset, model, target, count(*) FILTER (class = target) AS support,
        count(*) FILTER (prediction = target) AS predicted,
        count(*) FILTER (class = target AND prediction = target) AS hits
    FROM (SELECT *, unnest([0, 1]) AS target FROM logged_scores) GROUP BY ALL
), measures AS (
    SELECT *, if(hits = 0, 0, hits / predicted) AS p, if(hits = 0, 0, hits / support) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counts
)
SELECT dataset, model, target::TEXT AS report_line, p AS precision_value, r AS recall_value,
    f AS f1, support
FROM measures
UNION ALL
SELECT dataset, model, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM measures GROUP BY dataset, model
UNION ALL
SELECT dataset, model, 'weighted avg', sum(COLUMNS('^[prf]$') * support) / sum(support),
    sum(support)::BIGINT
FROM measures GROUP BY dataset, model
UNION ALL
SELECT dataset, model, 'accuracy', sum(hits) / sum(support) AS share, share, share,
    sum(support)::BIGINT
FROM measures GROUP BY dataset, model
