WITH payments AS (
    SELECT DISTINCT CASE WHEN NOT isnan(COLUMNS(*)) THEN COLUMNS(*) END FROM card_payments
)
SELECT txn_id,
    (COLUMNS('time|v\d+|amount') - avg(COLUMNS('time|v\d+|amount')) OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS('time|v\d+|amount')) OVER (), 0), 1),
    class
FROM payments
