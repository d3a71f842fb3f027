SELECT * FROM (
    SELECT txn_id, user_id, country,
        coalesce(time_since_signup_hours BETWEEN 0 AND 4, false) AS fast_signup,
        country IN (SELECT country FROM escalated_countries) AS risky_country
    FROM counted_purchases WHERE is_new
) WHERE fast_signup OR risky_country
