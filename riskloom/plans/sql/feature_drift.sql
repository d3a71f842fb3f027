WITH numbers AS (
    FROM (SELECT is_new, COLUMNS('value|age|day|hours|_count')::DOUBLE FROM counted_purchases)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE is_new)))
), borders AS (
    SELECT feature, list(x ORDER BY x) AS xs, list_transform(
        list_transform(range(1, 10), lambda k: (len(xs) - 1) * (k / 10)),
        lambda p: xs[floor(p)::INT + 1]
            + (xs[ceil(p)::INT + 1] - xs[floor(p)::INT + 1]) * (p - floor(p))) AS deciles
    FROM numbers WHERE NOT is_new AND x IS NOT NULL GROUP BY feature
), binned AS (
    SELECT is_new, feature, CASE WHEN x IS NOT NULL
        THEN coalesce(len(list_filter(deciles, lambda border: x > border)), 0)::VARCHAR END AS bin
    FROM numbers LEFT JOIN borders USING (feature)
    UNION ALL
    FROM (SELECT is_new, source, browser, sex, country FROM counted_purchases)
    UNPIVOT INCLUDE NULLS (bin FOR feature IN (source, browser, sex, country))
), bins AS (
    SELECT feature, bin, count(*) FILTER (NOT is_new) AS past, count(*) FILTER (is_new) AS recent
    FROM binned GROUP BY ALL
), shares AS (
    SELECT *, nullif(sum(past) OVER own, 0) AS past_rows,
        nullif(sum(recent) OVER own, 0) AS recent_rows,
        greatest(past, 0.5::DOUBLE) / past_rows AS p,
        greatest(recent, 0.5::DOUBLE) / recent_rows AS q
    FROM bins WINDOW own AS (PARTITION BY feature)
)
SELECT feature,
    sum(if(bin IS NULL, past, 0) / past_rows) AS past_missing_share,
    sum(if(bin IS NULL, recent, 0) / recent_rows) AS recent_missing_share,
    sum(if(bin IS NOT NULL AND past = 0, recent, 0) / recent_rows) AS unseen_share,
    sum((q - p) * ln(q / p)) AS stability_index,
    coalesce(stability_index > 0.25, false) AS drifted
FROM shares GROUP BY feature HAVING count(bin) > 0
