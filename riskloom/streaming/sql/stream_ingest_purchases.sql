SELECT txn_id, user_id, signup_time, purchase_time, purchase_value, device_id, ip_address_int,
    source, browser, sex, age, class, country, hour_of_day, day_of_week, time_since_signup_hours
FROM counted_purchases WHERE NOT is_new
