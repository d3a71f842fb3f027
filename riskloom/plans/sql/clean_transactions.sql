SELECT txn_id, user_id, signup_time, purchase_time, purchase_value, device_id, ip_address, source,
    browser, sex, age, class, ip_address_int
FROM counted_purchases WHERE NOT is_new
