SELECT * EXCLUDE (is_new, unseen_values) FROM prepared_purchases WHERE NOT is_new
