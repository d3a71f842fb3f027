"""Data preparation pipelines that turn raw transactions into model-ready tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from riskloom.models.preparation import CARD_INPUTS, PURCHASE_INPUTS, FeaturePreparation
from riskloom.operators import cleaning, imputation, profiling
from riskloom.operators.drift import population_stability_index
from riskloom.operators.features import derive_features
from riskloom.operators.history import counts_at_purchase_time
from riskloom.operators.rates import top_countries_by_fraud_rate
from riskloom.operators.refresh import upsert_features
from riskloom.operators.summaries import union_named_tables
from riskloom.plans import datasets
from riskloom.plans.datasets import CARD, ECOMMERCE
from riskloom.scratch import materialize
from riskloom.session import run_concurrently
from riskloom.settings import (
    FRAUD,
    KEY,
    LABEL,
    PURCHASE_CATEGORICAL_FEATURES,
    PURCHASE_NUMERIC_FEATURES,
)
from riskloom.sources.inputs import Inputs, read_input
from riskloom.sources.outputs import OutputFolder

FEATURE_TABLE = "purchase_features"

_POSITION_COLUMNS = tuple(f"{name}_position" for name in PURCHASE_CATEGORICAL_FEATURES)


def clean_transactions(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate purchases; report missing values, duplicates and invalid timestamps."""
    raw = read_input(spark, inputs, "purchases")
    cleaned = cleaning.clean_purchases(raw)
    OutputFolder(spark, output_dir).report(
        "ecommerce_cleaning",
        **profiling.profile_missing_and_invalid_times(raw),
        repeated_rows=cleaning.summarise_duplicates_by_stage(raw, cleaned),
    )
    return cleaned


def engineer_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive each purchase's country, time features and user and device purchase counts."""
    return datasets.purchase_features(spark, inputs)


def point_in_time_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute point-in-time purchase counts per user and device, without leaking future data."""
    return counts_at_purchase_time(
        datasets.load_purchases_with_duplicates(spark, inputs)
    )


def handle_missing(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Impute missing features with the median or mode, and flag rows that were already complete."""
    categorical_columns = ["source", "browser", "sex"]
    numeric_columns = [col(name).cast("double") for name in PURCHASE_NUMERIC_FEATURES]
    features = datasets.load_features_without_country(spark, inputs)
    df = materialize(features.select(KEY, *numeric_columns, *categorical_columns))
    fill_values = imputation.compute_fill_values(
        df, PURCHASE_NUMERIC_FEATURES, categorical_columns
    )
    return imputation.impute_missing(df, fill_values)


def prepare_ecommerce(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Scale and encode the purchase features and write the model-ready table.

    Returns the written rows, with each one-hot encoded feature represented by its active index.
    """
    features = materialize(datasets.load_model_features(spark, inputs, ECOMMERCE))
    table, num_features = write_ecommerce_table(
        features, OutputFolder(spark, output_dir)
    )
    feature_count = lit(num_features).alias("feature_count")
    return table.select(
        KEY, *PURCHASE_NUMERIC_FEATURES, *_POSITION_COLUMNS, feature_count, LABEL
    )


def feature_layout(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the feature and scaling parameters at each index of the purchase feature vector."""
    features = materialize(datasets.load_model_features(spark, inputs, ECOMMERCE))
    return PURCHASE_INPUTS.fit(features).layout(spark)


def prepare_card(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate card payments, scale every feature, then write and return the result."""
    raw = read_input(spark, inputs, "card_payments")
    output = OutputFolder(spark, output_dir)
    table = _write_card_table(raw, output)
    output.report(
        "card_preparation",
        repeated_rows=cleaning.summarise_duplicates_by_stage(raw, table),
    )
    return table


def prepare_all_datasets(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Clean, geolocate, derive features, rank countries and write both model-ready tables.

    Returns one summary row per dataset, covering its input and the table as read back.
    """
    raw_purchases = read_input(spark, inputs, "purchases")
    raw_payments = read_input(spark, inputs, "card_payments")
    lookup = datasets.load_country_lookup(spark, inputs)
    output = OutputFolder(spark, output_dir)

    def run_ecommerce() -> DataFrame:
        features = materialize(
            derive_features(raw_purchases, lookup).drop("user_id", "device_id")
        )
        table, num_features = write_ecommerce_table(features, output)
        reports = output.report(
            "ecommerce_preparation",
            **profiling.profile_missing_and_invalid_times(raw_purchases),
            repeated_rows=cleaning.summarise_duplicates_by_stage(raw_purchases, table),
            riskiest_countries=top_countries_by_fraud_rate(features),
        )
        riskiest_country = (
            reports["riskiest_countries"].filter("place = 1").select("country").scalar()
        )
        summary = _summarise_table(table, num_features, reports["repeated_rows"])
        return summary.withColumn("riskiest_country", riskiest_country)

    def run_card() -> DataFrame:
        table = _write_card_table(raw_payments, output)
        reports = output.report(
            "card_preparation",
            missing_values=profiling.missing_values(
                profiling.profile_columns(raw_payments)
            ),
            repeated_rows=cleaning.summarise_duplicates_by_stage(raw_payments, table),
        )
        summary = _summarise_table(
            table, len(CARD_INPUTS.numbers), reports["repeated_rows"]
        )
        return summary.withColumn("riskiest_country", lit(None).cast("string"))

    return union_named_tables(
        "dataset", run_concurrently(spark, {ECOMMERCE: run_ecommerce, CARD: run_card})
    )


def transform_new_purchases(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the scaling and encoding on labelled purchases, then transform new purchases."""
    fitted = PURCHASE_INPUTS.fit(
        materialize(datasets.load_model_features(spark, inputs, ECOMMERCE))
    )
    path = OutputFolder(spark, output_dir).save_model("purchase_preparation", fitted)
    preparation = FeaturePreparation.load(path)

    new_features = datasets.purchase_features(spark, inputs, "new_purchases")
    feature_count = lit(preparation.width).alias("feature_count")
    prepared = preparation.encode(preparation.scale(new_features))
    return prepared.select(
        KEY,
        *PURCHASE_NUMERIC_FEATURES,
        *_POSITION_COLUMNS,
        feature_count,
        "unseen_values",
    )


def feature_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure feature drift (PSI) between labelled and new purchases before scoring.

    Features are derived as they are for scoring, so user and device counts are computed per table.
    """
    lookup = datasets.load_country_lookup(spark, inputs)

    def load_model_inputs(name: str) -> DataFrame:
        features = derive_features(read_input(spark, inputs, name), lookup)
        return materialize(features.select(*PURCHASE_INPUTS.columns))

    actions = {
        name: partial(load_model_inputs, name)
        for name in ("purchases", "new_purchases")
    }
    baseline, current = run_concurrently(spark, actions).values()
    return population_stability_index(
        baseline, current, PURCHASE_NUMERIC_FEATURES, PURCHASE_CATEGORICAL_FEATURES
    )


def refresh_feature_table(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected purchases into the feature table and return the updated table.

    The first run builds the table from the labelled purchases. ``change_kind`` records how the
    latest upsert affected each row.
    """
    lookup = datasets.load_country_lookup(spark, inputs)
    batch = lookup.locate(
        datasets.load_distinct_purchases(spark, inputs, "new_purchases")
    )
    output = OutputFolder(spark, output_dir)
    if output.has(FEATURE_TABLE):
        existing = output.read(FEATURE_TABLE).drop("change_kind")
    else:
        features = derive_features(read_input(spark, inputs, "purchases"), lookup)
        existing = output.write(FEATURE_TABLE, features)
    return output.write(FEATURE_TABLE, upsert_features(existing, batch))


def write_ecommerce_table(
    features: DataFrame, output: OutputFolder
) -> tuple[DataFrame, int]:
    """Write scaled and encoded purchase features; return the table and the number of features.

    The table contains the scaled numeric columns, the one-hot indices and an assembled vector
    with feature name metadata. The vector layout is written to a separate table.
    """
    preparation = PURCHASE_INPUTS.fit(features)
    prepared = preparation.assemble(preparation.encode(preparation.scale(features)))
    table = prepared.select(
        KEY, *PURCHASE_NUMERIC_FEATURES, *_POSITION_COLUMNS, "features", LABEL
    )
    output.write("ecommerce_feature_names", preparation.layout(output.spark))
    return output.write("ecommerce_model_input", table), preparation.width


def _write_card_table(raw: DataFrame, output: OutputFolder) -> DataFrame:
    payments = materialize(cleaning.clean_card_payments(raw))
    return output.write("card_model_input", CARD_INPUTS.fit(payments).scale(payments))


def _summarise_table(
    table: DataFrame, feature_count: int, duplicate_summary: DataFrame
) -> DataFrame:
    raw_counts = duplicate_summary.filter(col("stage") == "raw").first()
    return table.agg(
        lit(raw_counts.row_count).cast("bigint").alias("raw_rows"),
        lit(raw_counts.repeated_rows).cast("bigint").alias("repeats_dropped"),
        count("*").alias("written_rows"),
        count_if(col(LABEL) == FRAUD).alias("fraud_rows"),
        lit(feature_count).alias("feature_count"),
    )
