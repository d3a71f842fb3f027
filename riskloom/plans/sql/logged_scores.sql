-- Each scored entry of the log once, with the class that it predicts.
SELECT DISTINCT *, (score > 0.5)::INT AS prediction FROM score_log WHERE NOT isnan(score)
