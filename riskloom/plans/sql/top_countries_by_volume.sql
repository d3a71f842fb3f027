SELECT (row_number() OVER (ORDER BY count(*) DESC, country))::INT AS place, country,
    count(*) AS transactions, count(*) OVER () AS countries_seen
FROM typed_purchases WHERE NOT is_new GROUP BY country QUALIFY place <= 10
