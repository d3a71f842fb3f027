WITH bounds AS (
    SELECT lower_bound_ip_address AS bound, min(country) AS country
    FROM ip_ranges WHERE bound IS NOT NULL GROUP BY bound
), matched AS (
    SELECT txn_id, unchecked_number AS ip_address_int,
        CASE WHEN unchecked_number IS NULL THEN (SELECT max(bound) FROM bounds)
            ELSE coalesce(bound, (SELECT min(bound) FROM bounds))
        END AS matched_lower_bound
    FROM ipv4_to_long ASOF LEFT JOIN bounds ON unchecked_number > bound
)
SELECT matched.*, coalesce(country, 'Unknown') AS country
FROM matched LEFT JOIN bounds ON bound = matched_lower_bound
