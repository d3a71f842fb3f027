WITH scored AS (
    SELECT sex, country, source, browser, (floor(age / 10) * 10)::BIGINT::VARCHAR AS age_band,
        class * prediction AS tp, (1 - class) * prediction AS fp,
        class * (1 - prediction) AS fn, (1 - class) * (1 - prediction) AS tn
    FROM engineer_features JOIN score_transactions USING (txn_id, class)
), overall AS (
    SELECT sum(tp) AS all_tp, sum(fp) AS all_fp, sum(fn) AS all_fn, sum(tn) AS all_tn FROM scored
), counted AS (
    SELECT segment, segment_value, sum(COLUMNS('^(tp|fp|fn|tn)$'))::BIGINT AS "\1"
    FROM scored UNPIVOT (segment_value FOR segment IN (sex, country, source, browser, age_band))
    GROUP BY segment, segment_value HAVING count(*) >= 50
)
SELECT counted.*, tp / nullif(tp + fp, 0) AS precision_value, tp / nullif(tp + fn, 0) AS recall_value,
    fp / nullif(fp + tn, 0) AS false_alarm_rate,
    recall_value - (all_tp - tp) / nullif(all_tp + all_fn - tp - fn, 0) AS recall_gap,
    false_alarm_rate - (all_fp - fp) / nullif(all_fp + all_tn - fp - tn, 0) AS false_alarm_gap
FROM counted, overall
