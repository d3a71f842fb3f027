"""Evaluation metrics for fraud classifiers that remain meaningful under class imbalance.

All metrics derive from scored rows with the label, a ranking ``score`` and a binary ``prediction``.
Each group in ``by`` (e.g. model or fold) is evaluated separately in the same pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    stack,
    struct,
    zeroifnull,
)

from riskloom.functions.numbers import ratio_or_zero
from riskloom.operators.ordering import running_totals
from riskloom.scratch import materialize
from riskloom.settings import DECISION_THRESHOLD, FRAUD, LABEL, LEGIT

# The (actual, predicted) classes of each confusion matrix cell.
OUTCOMES = {
    "tp": (FRAUD, FRAUD),
    "fp": (LEGIT, FRAUD),
    "fn": (FRAUD, LEGIT),
    "tn": (LEGIT, LEGIT),
}

_TIE_TOLERANCE = 1e-9
_SEGMENT_COLUMNS = ("segment", "segment_value")


def predicted_class(probability_col: str) -> Column:
    """Predict fraud where its probability exceeds the decision threshold."""
    return (col(probability_col) > DECISION_THRESHOLD).cast("int")


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn``, ``tn``, ``cases`` and ``frauds``; fraud is the positive class."""
    count_exprs = [
        expr(f"count_if({LABEL} = {actual} AND prediction = {predicted}) AS {name}")
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    counts = scored_df.groupBy(*by).agg(*count_exprs)
    return counts.selectExpr("*", "tp + fp + fn + tn AS cases", "tp + fn AS frauds")


def unpivot_confusion_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows, one per label and prediction pair."""
    cells = [[*map(lit, classes), col(name)] for name, classes in OUTCOMES.items()]
    return counts.select(
        *by, _stack_rows(cells).alias(LABEL, "prediction", "row_count")
    )


def per_class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and macro and weighted averages."""
    legit_metrics = _precision_recall_f1(hits="tn", false_alarms="fn", misses="fp")
    fraud_metrics = _precision_recall_f1(hits="tp", false_alarms="fp", misses="fn")
    cases = col("cases")
    frauds = col("frauds")
    fraud_rate = ratio_or_zero("frauds", "cases")
    macro_avg = [(a + b) / 2 for a, b in zip(legit_metrics, fraud_metrics)]
    weighted_avg = [
        a * (1 - fraud_rate) + b * fraud_rate
        for a, b in zip(legit_metrics, fraud_metrics)
    ]
    report = {
        str(LEGIT): [*legit_metrics, cases - frauds],
        str(FRAUD): [*fraud_metrics, frauds],
        "accuracy": [*[ratio_or_zero("tp + tn", "cases")] * 3, cases],
        "macro avg": [*macro_avg, cases],
        "weighted avg": [*weighted_avg, cases],
    }
    rows = _stack_rows([[lit(name), *metrics] for name, metrics in report.items()])
    columns = ("report_line", "precision_value", "recall_value", "f1", "support")
    return counts.select(*by, rows.alias(*columns))


def threshold_sweep(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each distinct score, count the cases ``flagged`` at or above it and the frauds among them.

    Scores are not binned: ties are aggregated before the shuffle and running totals are distributed.
    """
    sums = {"point_no": "1", "flagged": "cases", "flagged_frauds": "frauds"}
    return running_totals(
        confusion_counts(scored_df, [*by, "score"]), by, "-score", sums
    )


def precision_recall_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one curve point per distinct score, plus a starting point at recall 0, precision 1."""
    point = """struct(point_no, score AS threshold, flagged, flagged_frauds,
        flagged_frauds / flagged AS precision_value,
        try_divide(flagged_frauds, flagged_frauds_overall) AS recall_value)"""
    start_point = """struct(0L AS point_no, double(NULL) AS threshold, 0L AS flagged,
        0L AS flagged_frauds, 1D AS precision_value, 0D AS recall_value)"""
    points = f"IF(point_no = 1, array({start_point}, {point}), array({point}))"
    return threshold_sweep(scored_df, by).selectExpr(*by, f"inline({points})")


def evaluate(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, ``f1`` and two measures of area under the precision-recall curve.

    ``pr_auc`` uses the trapezoidal rule and ``average_precision`` a step function; both are null
    without scored frauds. MLlib's ``areaUnderPR`` has a different starting point and equals neither.
    """
    # The previous point is derived from the current row's counts, which avoids a lag window.
    curve_df = threshold_sweep(scored_df, by).selectExpr(
        "*",
        "IF(score IS NULL, NULL, frauds) AS rise",
        "flagged_frauds / flagged AS height",
        "coalesce(try_divide(flagged_frauds - frauds, flagged - cases), 1D) AS previous_height",
    )
    count_cols = (*OUTCOMES, "cases", "frauds")
    totals = curve_df.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in count_cols],
        expr(
            "try_divide(sum(rise * (height + previous_height) / 2), sum(rise)) AS pr_auc"
        ),
        expr("try_divide(sum(rise * height), sum(rise)) AS average_precision"),
    )
    return totals.fillna(0, count_cols).withColumn("f1", _f1("tp", "fp", "fn"))


def best_thresholds(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest threshold that maximizes F1, along with the existing predictions' F1."""
    candidates = threshold_sweep(scored_df, by).selectExpr(
        *by,
        "struct(tp, fp, fn) AS predicted",
        "score AS threshold",
        "flagged_frauds AS tp",
        "flagged - flagged_frauds AS fp",
        "flagged_frauds_overall - flagged_frauds AS fn",
    )
    metrics = struct(_f1("tp", "fp", "fn").alias("f1"), "threshold", "tp", "fp", "fn")
    default_f1 = _f1("sum(predicted.tp)", "sum(predicted.fp)", "sum(predicted.fn)")
    return (
        candidates.groupBy(*by)
        .agg(F.max(metrics).alias("best"), default_f1.alias("default_f1"))
        .filter("best.tp > 0")
        .select(
            *by,
            "best.threshold",
            "best.tp",
            "best.fp",
            "best.fn",
            "best.f1",
            "default_f1",
        )
    )


def thresholds_for_capacity(
    scored_df: DataFrame, per_thousand: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Find the lowest threshold within each ``per_thousand`` alert limit, with precision and recall.

    Tied cases are flagged together. If ties at the highest score exceed the limit, none is flagged.
    """

    def aggregate_at_capacity(capacity: int) -> Column:
        within_capacity = f"flagged * 1000 <= flagged_overall * {capacity}"
        return struct(
            lit(capacity).alias("per_thousand"),
            expr(f"min(IF({within_capacity}, score, NULL)) AS threshold"),
            expr(f"max(IF({within_capacity}, flagged, 0)) AS flagged"),
            expr(f"max(IF({within_capacity}, flagged_frauds, 0)) AS flagged_frauds"),
        )

    capacity_aggs = array(*map(aggregate_at_capacity, per_thousand)).alias("lines")
    thresholds = (
        threshold_sweep(scored_df, by)
        .groupBy(*by)
        .agg(capacity_aggs, F.sum("frauds").alias("frauds"))
    )
    return thresholds.select(*by, "frauds", inline("lines")).selectExpr(
        "* EXCEPT (frauds)",
        "try_divide(flagged_frauds, flagged) AS precision_value",
        "try_divide(flagged_frauds, frauds) AS recall_value",
    )


def calibration(
    scored_df: DataFrame, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compare mean predicted probability with the observed fraud rate in equal-width score bins.

    ``calibration_error`` is each group's mean absolute difference, weighted by bin size.
    """
    window = Window.partitionBy(*by)
    weighted_error = F.abs(col("mean_score") * col("cases") - col("frauds"))
    return (
        scored_df.groupBy(
            *by, expr(f"least(int(score * {num_bins}), {num_bins - 1}) AS band_no")
        )
        .agg(
            F.count("*").alias("cases"),
            count_if(col(LABEL) == FRAUD).alias("frauds"),
            avg("score").alias("mean_score"),
        )
        .withColumn("fraud_rate", col("frauds") / col("cases"))
        .withColumn(
            "calibration_error",
            F.sum(weighted_error).over(window) / F.sum("cases").over(window),
        )
    )


def segment_error_disparities(
    scored_df: DataFrame, segments: Mapping[str, Column], min_rows: int
) -> DataFrame:
    """Compute metrics per segment value, with recall and false positive rate gaps to all other rows.

    All segments and the overall total are counted in one pass. Null values and groups smaller than
    ``min_rows`` are not reported, but still count towards the comparison baseline.
    """
    segments_with_total = {**segments, "": lit("")}
    segment_pairs = [[lit(name), value] for name, value in segments_with_total.items()]
    unpivoted_df = scored_df.select(
        LABEL, "prediction", _stack_rows(segment_pairs).alias(*_SEGMENT_COLUMNS)
    )
    counts = materialize(confusion_counts(unpivoted_df.dropna(), _SEGMENT_COLUMNS))
    totals = (
        counts.filter("segment = ''")
        .agg(*[zeroifnull(F.sum(n)) for n in OUTCOMES])
        .first()
    )
    baseline = {name: f"({count}L - {name})" for name, count in zip(OUTCOMES, totals)}

    def rate_expr(numerator: str, complement: str) -> str:
        return f"try_divide({numerator}, {numerator} + {complement})"

    return counts.filter(f"segment <> '' AND cases >= {min_rows}").selectExpr(
        *_SEGMENT_COLUMNS,
        *OUTCOMES,
        f"{rate_expr('tp', 'fp')} AS precision_value",
        f"{rate_expr('tp', 'fn')} AS recall_value",
        f"{rate_expr('fp', 'tn')} AS false_alarm_rate",
        f"{rate_expr('tp', 'fn')} - {rate_expr(baseline['tp'], baseline['fn'])} AS recall_gap",
        f"{rate_expr('fp', 'tn')} - {rate_expr(baseline['fp'], baseline['tn'])} AS false_alarm_gap",
    )


def is_best(metric_col: str, within: Sequence[str]) -> Column:
    """Flag every model whose metric is within the tie tolerance of its group's maximum."""
    best = F.max(metric_col).over(Window.partitionBy(*within))
    return coalesce(col(metric_col) >= best - _TIE_TOLERANCE, lit(False))


def _f1(hits: str, false_alarms: str, misses: str) -> Column:
    return ratio_or_zero(f"2 * {hits}", f"2 * {hits} + {false_alarms} + {misses}")


def _precision_recall_f1(hits: str, false_alarms: str, misses: str) -> list[Column]:
    precision = ratio_or_zero(hits, f"{hits} + {false_alarms}")
    recall = ratio_or_zero(hits, f"{hits} + {misses}")
    return [precision, recall, _f1(hits, false_alarms, misses)]


def _stack_rows(rows: Sequence[Sequence[Column]]) -> Column:
    return stack(lit(len(rows)), *[cell for row in rows for cell in row])
