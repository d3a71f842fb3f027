WITH merged AS (
    SELECT * EXCLUDE (class, user_transaction_count, device_transaction_count)
    FROM counted_purchases QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY is_new DESC) = 1
), fresh AS (
    SELECT txn_id, user_id, device_id, purchase_value, age, source, browser, sex, country,
        hour_of_day, day_of_week, time_since_signup_hours, is_new,
        nullif(count(user_id) OVER (PARTITION BY user_id), 0) AS user_transaction_count,
        nullif(count(device_id) OVER (PARTITION BY device_id), 0) AS device_transaction_count
    FROM merged
)
SELECT fresh.* EXCLUDE (is_new), earlier.class,
    CASE WHEN earlier.txn_id IS NULL THEN 'inserted'
        WHEN is_new THEN 'replaced'
        WHEN fresh.user_transaction_count <> earlier.user_transaction_count
            OR fresh.device_transaction_count <> earlier.device_transaction_count THEN 'recounted'
        ELSE 'unchanged'
    END AS change_kind
FROM fresh LEFT JOIN engineer_features earlier ON earlier.txn_id = fresh.txn_id
