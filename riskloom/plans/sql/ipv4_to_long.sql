WITH split AS (
    SELECT *, TRY_CAST(string_split(replace(ip_address, ' ', ''), '.') AS BIGINT[]) AS parts
    FROM clean_transactions
)
SELECT txn_id, ip_address, ip_address_int AS checked_number,
    CASE WHEN regexp_full_match(ip_address || '.', '( *[+-]?[0-9]{1,9} *\.){4}')
        THEN ((parts[1] * 256 + parts[2]) * 256 + parts[3]) * 256 + parts[4]
    END AS unchecked_number
FROM split
