-- Every distinct transaction's score under its dataset's saved model, walking each tree to a leaf.
WITH RECURSIVE known AS MATERIALIZED (
    SELECT DISTINCT 'card' AS model, txn_id, feature, number FROM card_values
    UNION ALL
    SELECT 'ecommerce', * FROM (
        SELECT txn_id, COLUMNS('value|age|day|hours|_count')::DOUBLE FROM engineer_features
    ) UNPIVOT (number FOR feature IN (COLUMNS(* EXCLUDE (txn_id))))
    UNION ALL
    SELECT 'ecommerce', txn_id, name || '_' || category, 1
    FROM engineer_features UNPIVOT (category FOR name IN (source, browser, sex, country))
), walk AS (
    SELECT txn_id, class, node_id
    FROM labelled_keys JOIN saved_trees ON model = dataset AND node_depth = 0
    UNION ALL
    SELECT txn_id, class,
        CASE coalesce(number, CASE WHEN regexp_matches(feature, '^(source|browser|sex|country)_')
                THEN 0 END) < threshold
            WHEN true THEN yes_id WHEN false THEN no_id ELSE missing_id END
    FROM walk JOIN saved_trees USING (node_id) LEFT JOIN known USING (model, txn_id, feature)
    WHERE NOT is_leaf
)
SELECT model, txn_id, class, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS probability,
    (probability > 0.5)::INT AS prediction
FROM walk JOIN saved_trees USING (node_id) GROUP BY model, txn_id, class
