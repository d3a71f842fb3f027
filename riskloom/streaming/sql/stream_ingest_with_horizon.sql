WITH dated AS (
    SELECT *, arrival_time > min(arrival_time) OVER (PARTITION BY txn_id) + INTERVAL 24 HOURS AS is_overdue
    FROM typed_deliveries WHERE delivery_id IS NOT NULL
)
SELECT txn_id, delivery_id, arrival_time, user_id, signup_time, purchase_time, purchase_value, device_id,
    ip_address_int, source, browser, sex, age, class, country, hour_of_day, day_of_week,
    time_since_signup_hours, count(*) FILTER (is_overdue) OVER (PARTITION BY txn_id) AS overdue_copies
FROM dated QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrival_time, delivery_id) = 1
