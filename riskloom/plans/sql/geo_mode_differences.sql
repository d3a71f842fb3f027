WITH pairs AS (
    SELECT class, ranged.country AS by_range, nearest.country AS by_asof
    FROM engineer_features ranged JOIN geo_asof_join nearest USING (txn_id)
), ranged AS (
    SELECT by_range AS country, count(*) AS total, avg(class) AS rate,
        count(*) FILTER (by_range = by_asof) AS agreed
    FROM pairs GROUP BY country
), nearest AS (
    SELECT by_asof AS country, count(*) AS total, avg(class) AS rate FROM pairs GROUP BY country
)
SELECT country, coalesce(ranged.total, 0) AS range_rows, coalesce(nearest.total, 0) AS asof_rows,
    coalesce(agreed, 0) AS agreed_rows, ranged.rate AS range_fraud_rate,
    nearest.rate AS asof_fraud_rate
FROM ranged FULL JOIN nearest USING (country)
