SELECT dataset, model, per_thousand, threshold, flagged, flagged_frauds,
    flagged_frauds / nullif(flagged, 0) AS precision_value,
    flagged_frauds / nullif(frauds, 0) AS recall_value
FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS per_thousand FROM pr_areas)
JOIN pr_curve USING (dataset, model)
WHERE flagged <= cases * per_thousand // 1000
QUALIFY flagged = max(flagged) OVER (PARTITION BY dataset, model, per_thousand)
