SELECT DISTINCT txn_id, ip_address_int, country FROM typed_purchases WHERE NOT is_new
