SELECT txn_id, user_id, signup_time, purchase_time, purchase_value, device_id, ip_address, source,
    browser, sex, age, class, ip_address_int, hour_of_day, day_of_week, time_since_signup_hours,
    country
FROM counted_purchases WHERE NOT is_new ORDER BY txn_id LIMIT 10
