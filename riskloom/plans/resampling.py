"""Splitting, sampling and class rebalancing. All jobs operate on deduplicated transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from riskloom.models.preparation import PURCHASE_INPUTS, assemble_scaled_features
from riskloom.operators import sampling
from riskloom.operators.cleaning import deduplicate
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.ordering import number_rows
from riskloom.operators.oversampling import oversample
from riskloom.operators.profiling import class_balance
from riskloom.operators.summaries import create_small_dataframe, union_named_tables
from riskloom.plans import datasets
from riskloom.scratch import materialize
from riskloom.session import run_concurrently
from riskloom.settings import (
    CARD_FEATURES,
    FRAUD,
    KEY,
    LABEL,
    LEGIT,
    PURCHASE_NUMERIC_FEATURES,
    SAMPLE_ROWS,
)
from riskloom.sources.inputs import Inputs, read_input
from riskloom.sources.outputs import OutputFolder


def stratified_split(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign purchases to an 80/20 train/test split, stratified by label."""
    return sampling.with_split(
        datasets.load_distinct_purchases(spark, inputs).select(KEY, LABEL)
    )


def stratified_kfold(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign purchases to five shuffled folds, stratified by label."""
    return sampling.with_fold(
        datasets.load_distinct_purchases(spark, inputs).select(KEY, LABEL)
    )


def sample_n(
    spark: SparkSession, inputs: Inputs, count: int = SAMPLE_ROWS
) -> DataFrame:
    """Draw a reproducible random sample of exactly ``count`` rows from each dataset."""
    samples = {
        name: sampling.sample(df, count).select(col("draw_no").cast("int"), KEY, LABEL)
        for name, df in datasets.load_transaction_labels(spark, inputs).items()
    }
    return union_named_tables("dataset", samples)


def offset_slice(
    spark: SparkSession, inputs: Inputs, offset: int = 10_000
) -> DataFrame:
    """Skip each dataset's first ``offset`` rows by key and return the rest as a holdout set."""
    transactions = union_named_tables(
        "dataset", datasets.load_transaction_labels(spark, inputs)
    )
    return (
        number_rows(transactions, [KEY], "number", within=["dataset"])
        .filter(col("number") > offset)
        .select("dataset", KEY, (col("number") - 1).alias("row_position"), LABEL)
    )


def class_weights(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Add balanced and positive-class weights to both datasets to offset imbalance in training."""

    def with_class_weights(df: DataFrame) -> DataFrame:
        counts = sampling.class_counts(df)
        return df.withColumns(
            {
                "balanced_weight": sampling.balanced_weight(counts),
                "positive_weight": sampling.positive_weight(counts),
            }
        )

    transactions = datasets.load_transaction_labels(spark, inputs)
    return union_named_tables(
        "dataset", {name: with_class_weights(df) for name, df in transactions.items()}
    )


def undersample(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Undersample purchases to the minority class size, write the sample and flag each row."""
    # Including the label in the deduplication key lets Spark drop unsampled rows before the shuffle.
    purchases = deduplicate(read_input(spark, inputs, "purchases"), [KEY, LABEL])
    flagged = sampling.with_undersample_flag(purchases)
    output = OutputFolder(spark, output_dir)
    sampled = output.write(
        "undersampled_purchases", flagged.filter("kept").select(purchases.columns)
    )
    output.report(
        "undersampling", class_balance=_compare_class_balance(purchases, sampled)
    )
    return flagged.select(KEY, LABEL, "kept", "kept_per_class")


def minority_neighbours(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the five exact nearest neighbours of each fraudulent card payment within its class."""
    vectors = assemble_scaled_features(
        datasets.card_payments(spark, inputs), CARD_FEATURES
    )
    return nearest_neighbours(_materialize_fraud_points(vectors))


def approx_minority_neighbours(
    spark: SparkSession, inputs: Inputs, reach: float = 1.0
) -> DataFrame:
    """Find five approximate nearest neighbours of each fraudulent purchase within its class.

    Distances use the seven numeric features. The search is exact at full ``reach`` and faster at
    lower values; see ``nearest_neighbours``.
    """
    features = datasets.load_features_without_country(spark, inputs)
    numeric_features = materialize(
        features.select(KEY, LABEL, *PURCHASE_NUMERIC_FEATURES)
    )
    fraud_vectors = _materialize_fraud_points(
        assemble_scaled_features(numeric_features, PURCHASE_NUMERIC_FEATURES)
    )
    return nearest_neighbours(fraud_vectors, reach=reach)


def smote_oversample(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Balance the card classes with SMOTE, interpolating between minority class neighbours."""
    vectors = assemble_scaled_features(
        materialize(datasets.card_payments(spark, inputs)), CARD_FEATURES
    )
    oversampled = oversample(vectors).select(
        "synthetic",
        coalesce("row_no", KEY).alias("row_no"),
        LABEL,
        coalesce("base_id", KEY).alias("base_id"),
        "neighbour_id",
        "fraction",
        "features",
    )
    output = OutputFolder(spark, output_dir)
    balanced = output.write("oversampled_cards", oversampled)
    output.report(
        "oversampling", class_balance=_compare_class_balance(vectors, balanced)
    )
    return balanced


def balanced_training_set(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    reach: float = 1.0,
) -> DataFrame:
    """Split purchases, oversample only the training set, write both and return class counts."""
    features = materialize(
        datasets.load_model_features(spark, inputs, datasets.ECOMMERCE)
    )
    splits = sampling.split_train_test(sampling.with_split(features))
    preparation = PURCHASE_INPUTS.fit(splits[0])
    train, test = (
        preparation.transform(df).select(KEY, LABEL, "features") for df in splits
    )

    output = OutputFolder(spark, output_dir)

    def write_train() -> DataFrame:
        return output.write("balanced_training_set", oversample(train, reach=reach))

    def write_test() -> DataFrame:
        return output.write("test_set", test.withColumn("synthetic", lit(False)))

    return _count_classes_by_split(
        run_concurrently(spark, {"train": write_train, "test": write_test})
    )


def _materialize_fraud_points(vectors: DataFrame) -> DataFrame:
    return materialize(vectors.filter(col(LABEL) == FRAUD).select(KEY, "features"))


def _compare_class_balance(before: DataFrame, after: DataFrame) -> DataFrame:
    return union_named_tables(
        "stage", {"before": class_balance(before), "after": class_balance(after)}
    )


def _count_classes_by_split(splits: dict[str, DataFrame]) -> DataFrame:
    combined = union_named_tables(
        "split_name",
        {name: df.select(LABEL, "synthetic") for name, df in splits.items()},
    )
    counts = combined.groupBy("split_name", LABEL).agg(
        count_if(~col("synthetic")).alias("original_rows"),
        count_if("synthetic").alias("synthetic_rows"),
        F.count("*").alias("written_rows"),
    )
    group_keys = [(name, label) for name in splits for label in (LEGIT, FRAUD)]
    all_groups = create_small_dataframe(
        combined.sparkSession, group_keys, f"split_name string, {LABEL} int"
    )
    return all_groups.join(counts, ["split_name", LABEL], "left").fillna(0)
