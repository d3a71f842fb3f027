SELECT txn_id, user_id, device_id, purchase_value, age, source, browser, sex, country, hour_of_day,
    day_of_week, time_since_signup_hours, user_transaction_count, device_transaction_count, class
FROM counted_purchases WHERE NOT is_new
