SELECT txn_id, device_id,
    CASE WHEN device_id IS NOT NULL AND purchase_time IS NOT NULL
        THEN count(*) OVER (PARTITION BY device_id, purchase_time::DATE) END AS device_day_count,
    CASE WHEN device_id IS NOT NULL
        THEN count(DISTINCT user_id) OVER (PARTITION BY device_id) END AS device_user_count,
    coalesce(device_day_count > 5 OR device_user_count > 1, false) AS flagged
FROM clean_transactions
