SELECT model,
    (row_number() OVER (PARTITION BY model ORDER BY avg(gain) DESC, feature))::INT AS place,
    feature, count(*) AS split_count, avg(gain) AS mean_gain,
    avg(gain) / sum(avg(gain)) OVER (PARTITION BY model) AS gain_share,
    sum(gain) / sum(sum(gain)) OVER (PARTITION BY model) AS total_gain_share
FROM saved_trees WHERE NOT is_leaf GROUP BY model, feature QUALIFY place <= 10
