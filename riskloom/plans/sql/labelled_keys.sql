-- The key and class of each distinct transaction of both datasets.
SELECT 'ecommerce' AS dataset, txn_id, class FROM purchases
UNION SELECT 'card', txn_id, class FROM card_payments
