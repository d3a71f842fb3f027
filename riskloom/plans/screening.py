"""Rule-based screening of deduplicated purchases and review queue generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.models import importance
from riskloom.models.preparation import PURCHASE_INPUTS
from riskloom.models.shapley import with_contributions
from riskloom.operators import rules
from riskloom.operators.cleaning import parse_purchases
from riskloom.operators.features import frequency_measures, with_time_features
from riskloom.operators.ordering import number_rows
from riskloom.operators.refresh import find_affected_rows
from riskloom.operators.rings import find_device_rings
from riskloom.plans import datasets
from riskloom.scratch import materialize
from riskloom.settings import KEY, LABEL
from riskloom.sources.inputs import Inputs, read_input
from riskloom.sources.outputs import OutputFolder


def rule_fast_signup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag purchases made within four hours of signup for additional verification."""
    return datasets.load_distinct_purchases(spark, inputs).select(
        KEY,
        "user_id",
        "time_since_signup_hours",
        rules.is_fast_signup().alias("needs_verification"),
    )


def rule_device_velocity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag purchases on devices with more than five purchases that day or more than one user."""
    flagged = rules.with_device_velocity(
        datasets.load_purchases_with_duplicates(spark, inputs)
    )
    return flagged.select(
        KEY, "device_id", "device_day_count", "device_user_count", "flagged"
    )


def rule_geo_risk(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score new purchases by their country's historical fraud rate and escalate the riskiest."""
    lookup = datasets.load_country_lookup(spark, inputs)
    new_purchases = lookup.locate(
        datasets.load_distinct_purchases(spark, inputs, "new_purchases")
    )
    scored = rules.with_country_risk(
        new_purchases, lookup.locate(datasets.load_distinct_purchases(spark, inputs))
    )
    return scored.select(KEY, "country", "past_transactions", "risk_score", "escalate")


def rule_backtest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backtest the three rules on labelled purchases, individually and combined."""
    purchases = rules.with_device_velocity(
        datasets.load_purchases_with_duplicates(spark, inputs)
    )
    geolocated = datasets.load_country_lookup(spark, inputs).locate(purchases)
    rule_inputs = materialize(
        geolocated.select(
            KEY,
            "country",
            "flagged",
            rules.is_fast_signup().alias("fast"),
            "purchase_value",
            LABEL,
        )
    )
    fast_signup = col("fast")
    device_velocity = col("flagged")
    geo_risk = col("escalate")
    flags = {
        "fast_signup": fast_signup,
        "device_velocity": device_velocity,
        "geo_risk": geo_risk,
    }
    screened = rules.with_country_risk(rule_inputs, labelled=rule_inputs)
    return rules.backtest(
        screened, flags | {"any_rule": fast_signup | device_velocity | geo_risk}
    )


def build_review_queue(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Queue new purchases flagged by the saved model or a rule, in descending score order.

    User and device counts span historical and new purchases, with corrections applied.
    ``reasons`` lists up to three features with the largest positive contributions to the score.
    """
    lookup = datasets.load_country_lookup(spark, inputs)
    model = datasets.load_saved_model(spark, inputs, datasets.ECOMMERCE)
    new_purchases = read_input(spark, inputs, "new_purchases").withColumn(
        "is_new", lit(True)
    )
    history_columns = (KEY, "user_id", "device_id", "purchase_time")
    history = read_input(spark, inputs, "purchases").select(*history_columns)
    related_history = (
        find_affected_rows(history, new_purchases)
        .filter("NOT replaced")
        .select(history.columns)
    )
    merged = parse_purchases(
        new_purchases.unionByName(
            materialize(related_history), allowMissingColumns=True
        )
    )
    new_with_counts = rules.with_device_velocity(merged, frequency_measures()).filter(
        "is_new"
    )

    geolocated = lookup.locate(with_time_features(new_with_counts))
    enriched = rules.with_country_risk(
        geolocated, lookup.locate(datasets.load_distinct_purchases(spark, inputs))
    )
    flags = {
        "model_alert": col("margin") > 0,
        "fast_signup": rules.is_fast_signup(),
        "device_velocity": col("flagged"),
        "geo_risk": col("escalate"),
    }
    suspicious = model.score(enriched).withColumns(flags).filter(" OR ".join(flags))
    reasons = importance.reasons(model, PURCHASE_INPUTS.columns).alias("reasons")
    explained = with_contributions(suspicious, model)
    cases = materialize(explained.select(KEY, "margin", "probability", *flags, reasons))
    ranked = number_rows(
        cases, [F.round("margin", importance.MARGIN_DECIMALS).desc(), KEY], "place"
    )
    review_queue = ranked.select(KEY, "place", *cases.columns[1:])
    return OutputFolder(spark, output_dir).write("review_queue", review_queue)


def shared_device_rings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find connected components of accounts linked by shared devices."""
    return find_device_rings(read_input(spark, inputs, "purchases"))
