WITH features AS (
    SELECT txn_id, COLUMNS('value|age|day|hours|_count')::DOUBLE, source, browser, sex
    FROM engineer_features
)
SELECT txn_id,
    coalesce(COLUMNS('value|age|day|hours|_count'),
        median(COLUMNS('value|age|day|hours|_count')) OVER ()),
    coalesce(source, (SELECT mode(source ORDER BY source) FROM features)) AS source,
    coalesce(browser, (SELECT mode(browser ORDER BY browser) FROM features)) AS browser,
    coalesce(sex, (SELECT mode(sex ORDER BY sex) FROM features)) AS sex,
    (10 - list_count([*COLUMNS('value|age|day|hours|_count')])
        - list_count([source, browser, sex]))::INT AS missing_features,
    missing_features = 0 AS complete
FROM features
