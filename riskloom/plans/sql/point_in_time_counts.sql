WITH counted AS (
    SELECT txn_id,
        nullif(count(user_id) OVER (PARTITION BY user_id ORDER BY purchase_time), 0)
            AS user_count_so_far,
        nullif(count(device_id) OVER (PARTITION BY device_id ORDER BY purchase_time), 0)
            AS device_count_so_far,
        nullif(count(device_id) OVER (PARTITION BY device_id ORDER BY purchase_time
            RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW), 0) AS device_count_24h
    FROM clean_transactions WHERE purchase_time IS NOT NULL
)
SELECT txn_id, user_count_so_far, device_count_so_far, device_count_24h
FROM clean_transactions LEFT JOIN counted USING (txn_id)
