SELECT (row_number() OVER (ORDER BY abs(corr(number, class)) DESC, feature))::INT AS place, feature,
    corr(number, class) AS correlation,
    round_even(abs(correlation) * 10000, 0) / 10000 AS abs_correlation
FROM card_values GROUP BY feature HAVING min(number) < max(number) AND min(class) < max(class)
QUALIFY place <= 10
