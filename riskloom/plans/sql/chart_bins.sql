-- The histogram of every chart.
WITH widened AS (
    SELECT * REPLACE (lo - if(lo = hi, 0.5, 0) AS lo, hi + if(lo = hi, 0.5, 0) AS hi)
    FROM charted_values
), placed AS (
    SELECT feature, class, lo, hi, bins,
        least(floor((number - lo) * bins / (hi - lo)), bins - 1)::INT AS bin_no, 1 AS weight
    FROM widened
    UNION ALL
    SELECT *, unnest(range(bins))::INT, 0
    FROM (SELECT DISTINCT feature, class, lo, hi, bins FROM widened)
)
SELECT feature, class, bin_no, lo + bin_no * (hi - lo) / bins AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / bins AS bin_high, sum(weight)::BIGINT AS row_count
FROM placed GROUP BY ALL
