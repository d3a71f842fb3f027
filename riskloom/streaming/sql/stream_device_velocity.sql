SELECT device_id, purchase_time::DATE AS purchase_day, count(*) AS transactions,
    count(DISTINCT user_id) AS user_count, min(purchase_time) AS first_time,
    max(purchase_time) AS last_time
FROM clean_transactions WHERE device_id IS NOT NULL AND purchase_time IS NOT NULL
GROUP BY ALL HAVING transactions > 5 OR user_count > 1
