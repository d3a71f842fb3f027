SELECT txn_id, user_id, time_since_signup_hours,
    coalesce(time_since_signup_hours BETWEEN 0 AND 4, false) AS needs_verification
FROM engineer_features
