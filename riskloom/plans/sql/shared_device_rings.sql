WITH RECURSIVE used AS MATERIALIZED (
    SELECT DISTINCT txn_id, user_id, device_id, class
    FROM purchases WHERE user_id IS NOT NULL AND device_id IS NOT NULL
), heard AS (
    -- Each device passes the least id that has just reached it on to its users.
    SELECT user_id, user_id AS ring_id FROM used
    UNION
    SELECT user_id, ring_id
    FROM (SELECT device_id, min(ring_id) AS ring_id FROM heard JOIN used USING (user_id) GROUP BY 1)
    JOIN used USING (device_id)
), members AS (
    SELECT user_id, min(ring_id) AS ring_id FROM heard GROUP BY user_id
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT device_id) AS ring_devices,
        count(*) AS ring_transactions, sum(class)::BIGINT AS ring_frauds
    FROM members JOIN used USING (user_id) GROUP BY ring_id
)
SELECT user_id, rings.* FROM members JOIN rings USING (ring_id) WHERE ring_users > 1
