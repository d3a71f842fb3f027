WITH flags AS (
    SELECT class, purchase_value, needs_verification AS fast_signup, flagged AS device_velocity,
        country IN (SELECT country FROM escalated_countries) AS geo_risk
    FROM engineer_features
    JOIN rule_fast_signup USING (txn_id) JOIN rule_device_velocity USING (txn_id)
), verdicts AS (
    SELECT * FROM (SELECT *, fast_signup OR device_velocity OR geo_risk AS any_rule FROM flags)
    UNPIVOT (hit FOR rule_name IN (fast_signup, device_velocity, geo_risk, any_rule))
), names AS (
    SELECT unnest(['fast_signup', 'device_velocity', 'geo_risk', 'any_rule']) AS rule_name
)
SELECT rule_name, count(*) FILTER (hit) AS flagged,
    count(*) FILTER (hit AND class = 1) AS flagged_frauds,
    coalesce(avg(class) FILTER (hit), 0) AS precision_value,
    coalesce(avg(hit::INT) FILTER (class = 1), 0) AS recall_value,
    coalesce(avg(hit::INT) FILTER (class = 0), 0) AS legit_flagged_share,
    coalesce(sum(purchase_value) FILTER (hit AND class = 1), 0) AS fraud_value_caught
FROM names LEFT JOIN verdicts USING (rule_name) GROUP BY rule_name
