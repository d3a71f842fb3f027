SELECT * EXCLUDE (is_new, class) FROM prepared_purchases WHERE is_new
