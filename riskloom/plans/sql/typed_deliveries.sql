-- Every row of old and new purchases and of the feed, typed, located and with its time features.
WITH delivered AS (
    SELECT *, false AS is_new FROM purchases
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM new_purchases
    UNION ALL BY NAME
    SELECT * FROM purchase_feed
), typed AS (
    SELECT * EXCLUDE (signup_time, purchase_time, purchase_value),
        CASE WHEN NOT isnan(purchase_value) THEN purchase_value END AS purchase_value,
        CASE WHEN length(COLUMNS('^[sp].*_time')) = 19 AND COLUMNS('^[sp].*_time') >= '0001'
            AND COLUMNS('^[sp].*_time')
                = strftime(TRY_CAST(COLUMNS('^[sp].*_time') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
        THEN TRY_CAST(COLUMNS('^[sp].*_time') AS TIMESTAMP) END
    FROM delivered
)
SELECT typed.*, ip_address_int, coalesce(country, 'Unknown') AS country,
    hour(purchase_time)::INT AS hour_of_day,
    (isodow(purchase_time) - 1)::INT AS day_of_week,
    date_diff('second', signup_time, purchase_time) / 3600 AS time_since_signup_hours
FROM typed LEFT JOIN address_countries USING (ip_address)
