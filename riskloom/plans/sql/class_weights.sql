SELECT dataset, txn_id, class,
    count(*) OVER whole / (count(DISTINCT class) OVER whole * count(*) OVER own) AS balanced_weight,
    if(class = 0, 1, sum(1 - class) OVER whole / count(*) OVER own) AS positive_weight
FROM labelled_keys WINDOW whole AS (PARTITION BY dataset), own AS (PARTITION BY dataset, class)
