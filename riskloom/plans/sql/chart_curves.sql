-- The density curve of every chart, summed value by value.
WITH curves AS (
    SELECT feature, class, lo, hi, bins, stddev_samp(number) * count(*) ** -0.2 AS bandwidth
    FROM charted_values GROUP BY ALL HAVING min(number) < max(number)
), grid AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS grid_value
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM curves)
), sums AS (
    SELECT g.feature, g.class, point_no, grid_value, bandwidth,
        sum(exp(-(((grid_value - number) / bandwidth) ** 2) / 2)
            / bandwidth / sqrt(2 * pi()) * (g.hi - g.lo) / g.bins) AS height
    FROM grid g
    JOIN charted_values v ON v.feature = g.feature AND v.class IS NOT DISTINCT FROM g.class
    GROUP BY ALL
)
SELECT * EXCLUDE (height), if(height < 1e-9, 0, height) AS scaled_density FROM sums
