WITH past AS (
    SELECT country, count(*) AS transactions, avg(class) AS rate FROM engineer_features GROUP BY ALL
)
SELECT txn_id, country, coalesce(transactions, 0) AS past_transactions,
    if(transactions >= 50, rate, (SELECT avg(class) FROM engineer_features)) AS risk_score,
    country IN (SELECT country FROM escalated_countries) AS escalate
FROM counted_purchases LEFT JOIN past USING (country) WHERE is_new
