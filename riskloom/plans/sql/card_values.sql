-- One row per present feature value of every delivered card payment.
SELECT txn_id, class, feature, number
FROM card_payments UNPIVOT (number FOR feature IN (COLUMNS(* EXCLUDE (txn_id, class))))
WHERE NOT isnan(number)
