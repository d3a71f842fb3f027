-- The riskiest countries whose fraud rate is above the overall one.
SELECT country FROM top_risky_countries
WHERE frauds / transactions > (SELECT sum(class) / count(*) FROM engineer_features)
