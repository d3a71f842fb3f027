WITH layout AS (
    SELECT 'purchases' AS table_name, column_name, column_type, row_number() OVER () AS column_no,
        (SELECT count(*) FROM purchases) AS row_count
    FROM (DESCRIBE purchases)
    UNION ALL
    SELECT 'ip_ranges', column_name, column_type, row_number() OVER (),
        (SELECT count(*) FROM ip_ranges)
    FROM (DESCRIBE ip_ranges)
    UNION ALL
    SELECT 'card_payments', column_name, column_type, row_number() OVER (),
        (SELECT count(*) FROM card_payments)
    FROM (DESCRIBE card_payments)
), counts AS (
    SELECT 'purchases' AS table_name, count(COLUMNS(* EXCLUDE (purchase_value))),
        count(*) FILTER (NOT isnan(purchase_value)) AS purchase_value
    FROM purchases
    UNION ALL BY NAME
    SELECT 'ip_ranges' AS table_name, count(COLUMNS(*)) FROM ip_ranges
    UNION ALL BY NAME
    SELECT 'card_payments' AS table_name, count(CASE WHEN NOT isnan(COLUMNS(*)) THEN 1 END)
    FROM card_payments
), filled AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE filled_count
)
SELECT table_name, column_name, column_no::INT AS column_no,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type) END AS data_type,
    row_count, (count(*) OVER (PARTITION BY table_name))::INT AS column_count, filled_count
FROM layout JOIN filled USING (table_name, column_name)
