-- Each old and new purchase once, with the user's and the device's purchases in its own table.
SELECT *,
    nullif(count(user_id) OVER (PARTITION BY is_new, user_id), 0) AS user_transaction_count,
    nullif(count(device_id) OVER (PARTITION BY is_new, device_id), 0) AS device_transaction_count
FROM (SELECT DISTINCT * FROM typed_purchases)
