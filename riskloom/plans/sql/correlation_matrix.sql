WITH cells AS MATERIALIZED (
    SELECT * FROM (
        SELECT row_number() OVER () AS line, COLUMNS(* EXCLUDE (txn_id))::DOUBLE FROM card_payments
    ) UNPIVOT (number FOR name IN (COLUMNS(* EXCLUDE (line)))) WHERE NOT isnan(number)
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS pairs,
        CASE WHEN min(a.number) < max(a.number) AND min(b.number) < max(b.number)
            THEN corr(a.number, b.number) END AS correlation
    FROM cells a JOIN cells b USING (line) GROUP BY ALL
), names AS (
    SELECT list(column_name) AS every FROM (DESCRIBE card_payments) WHERE column_name <> 'txn_id'
), grid AS (
    SELECT column_a, unnest(every) AS column_b
    FROM (SELECT unnest(every) AS column_a, every FROM names)
)
SELECT column_a, column_b, coalesce(pairs, 0) AS pair_count, correlation
FROM grid LEFT JOIN measured USING (column_a, column_b)
