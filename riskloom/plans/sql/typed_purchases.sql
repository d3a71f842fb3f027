-- Every delivered row of old and new purchases, typed, located and with its time features.
SELECT * EXCLUDE (delivery_id, arrival_time) FROM typed_deliveries WHERE delivery_id IS NULL
