SELECT dataset, txn_id,
    row_number() OVER (PARTITION BY dataset ORDER BY txn_id) - 1 AS row_position, class
FROM labelled_keys QUALIFY row_position >= 10000
