WITH labels AS (
    SELECT 'ecommerce' AS dataset, 'raw' AS stage, class FROM purchases
    UNION ALL SELECT 'ecommerce', 'distinct', class FROM (SELECT DISTINCT * FROM purchases)
    UNION ALL SELECT 'card', 'raw', class FROM card_payments
    UNION ALL SELECT 'card', 'distinct', class FROM (SELECT DISTINCT * FROM card_payments)
)
SELECT dataset, stage, class, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset, stage) AS class_percent
FROM labels GROUP BY dataset, stage, class
