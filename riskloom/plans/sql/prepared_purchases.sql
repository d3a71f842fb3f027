-- Old and new purchases under the scaling and encoding that the old ones give.
WITH numbers AS (
    SELECT * FROM (
        SELECT is_new, txn_id, COLUMNS('value|age|day|hours|_count')::DOUBLE FROM counted_purchases
    ) UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (is_new, txn_id))))
), scaling AS (
    SELECT feature, coalesce(avg(number) FILTER (NOT is_new), 0) AS mean,
        coalesce(nullif(stddev_pop(number) FILTER (NOT is_new), 0), 1) AS divisor
    FROM numbers GROUP BY feature
), scaled AS (
    SELECT * FROM (
        SELECT is_new, txn_id, feature, (number - mean) / divisor AS number
        FROM numbers JOIN scaling USING (feature)
    ) PIVOT (first(number) FOR feature IN (
        'purchase_value', 'age', 'hour_of_day', 'day_of_week', 'time_since_signup_hours',
        'user_transaction_count', 'device_transaction_count'))
), categories AS (
    SELECT is_new, txn_id, class, unnest([1, 2, 3, 4]) AS block,
        unnest([source, browser, sex, country]) AS category
    FROM counted_purchases
), seen AS (
    SELECT DISTINCT block, category FROM categories WHERE NOT is_new
), indicators AS (
    SELECT *, (6 + row_number() OVER (ORDER BY block, category NULLS LAST))::INT AS slot
    FROM (
        SELECT * FROM seen
        QUALIFY row_number() OVER (PARTITION BY block ORDER BY category NULLS LAST) > 1)
), encoded AS (
    SELECT is_new, txn_id,
        max(slot) FILTER (c.block = 1) AS source_position,
        max(slot) FILTER (c.block = 2) AS browser_position,
        max(slot) FILTER (c.block = 3) AS sex_position,
        max(slot) FILTER (c.block = 4) AS country_position,
        (SELECT 7 + count(*) FROM indicators)::INT AS feature_count,
        (4 - count(s.block))::INT AS unseen_values, class
    FROM categories c
    LEFT JOIN seen s ON s.block = c.block AND s.category IS NOT DISTINCT FROM c.category
    LEFT JOIN indicators i ON i.block = c.block AND i.category IS NOT DISTINCT FROM c.category
    GROUP BY is_new, txn_id, class
)
SELECT * FROM scaled JOIN encoded USING (is_new, txn_id)
