-- Every address text of any purchase, with its number and the country that contains it.
WITH texts AS (
    SELECT ip_address, trim(ip_address, ' ') AS bare, string_split(bare, '.') AS parts
    FROM (
        SELECT ip_address FROM purchases UNION SELECT ip_address FROM new_purchases
        UNION SELECT ip_address FROM purchase_feed
    )
), split AS (
    SELECT *, TRY_CAST(parts AS BIGINT[]) AS numbers FROM texts
), numbered AS (
    SELECT ip_address, CASE
        WHEN regexp_full_match(bare, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND list_max(numbers) <= 255
        THEN ((numbers[1] * 256 + numbers[2]) * 256 + numbers[3]) * 256 + numbers[4]
        WHEN regexp_full_match(bare, '[0-9]+(\.[0-9]+)?') AND numbers[1] < 4294967296
        THEN numbers[1]
    END AS ip_address_int
    FROM split
), ranges AS (
    SELECT *, unnest(generate_series(greatest(lower_bound_ip_address, 0) // 1000000,
        least(upper_bound_ip_address, 4294967296) // 1000000)) AS million
    FROM ip_ranges
), winners AS (
    SELECT ip_address, country
    FROM numbered JOIN ranges ON million = ip_address_int // 1000000
    WHERE ip_address_int BETWEEN lower_bound_ip_address AND upper_bound_ip_address
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ip_address
        ORDER BY lower_bound_ip_address DESC, upper_bound_ip_address, country NULLS LAST)
)
SELECT ip_address, ip_address_int, country FROM numbered LEFT JOIN winners USING (ip_address)
