WITH frequencies AS (
    SELECT column_name, content, count(*) AS occurrences
    FROM purchases UNPIVOT (content FOR column_name IN (
        signup_time, purchase_time, device_id, ip_address, source, browser, sex))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(occurrences), 0)::BIGINT AS value_count,
    count(content) AS distinct_count,
    first(content ORDER BY occurrences DESC, content) AS top_value, max(occurrences) AS top_count
FROM table_overview LEFT JOIN frequencies USING (column_name)
WHERE table_name = 'purchases' AND data_type = 'string' GROUP BY column_name
