SELECT table_name, column_name, row_count - filled_count AS missing_count,
    round_even(missing_count / row_count * 100 * 100, 0) / 100 AS missing_percent,
    (row_number() OVER (PARTITION BY table_name ORDER BY filled_count, column_name))::INT AS place
FROM table_overview WHERE table_name <> 'ip_ranges' AND filled_count < row_count
