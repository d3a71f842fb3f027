SELECT * REPLACE (CASE WHEN NOT isnan(purchase_value) THEN purchase_value END AS purchase_value)
FROM (SELECT *, count(*) - 1 AS surplus_copies FROM purchases GROUP BY ALL)
WHERE surplus_copies > 0
