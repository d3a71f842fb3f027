SELECT row_number() OVER (ORDER BY purchase_value DESC NULLS LAST, txn_id) AS place, txn_id,
    purchase_value, class
FROM clean_transactions
