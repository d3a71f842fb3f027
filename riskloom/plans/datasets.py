"""Shared loaders for job inputs at each stage of preprocessing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.preparation import CARD_INPUTS, PURCHASE_INPUTS
from riskloom.models.trees import TreeModel
from riskloom.operators.cleaning import (
    clean_card_payments,
    clean_purchases,
    parse_purchases,
)
from riskloom.operators.features import derive_features, with_time_features
from riskloom.operators.geolocation import CountryLookup
from riskloom.operators.sampling import with_split
from riskloom.scratch import materialize
from riskloom.settings import KEY, LABEL
from riskloom.sources.inputs import Inputs, read_input

ECOMMERCE, CARD = "ecommerce", "card"
MODEL_INPUTS = {ECOMMERCE: PURCHASE_INPUTS, CARD: CARD_INPUTS}


def load_country_lookup(spark: SparkSession, inputs: Inputs) -> CountryLookup:
    """Load the IP ranges as a country lookup, ready for joining."""
    return CountryLookup.of(read_input(spark, inputs, "ip_ranges"))


def load_purchases_with_duplicates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load typed purchases with time features, keeping duplicates."""
    return with_time_features(parse_purchases(read_input(spark, inputs, "purchases")))


def load_distinct_purchases(
    spark: SparkSession, inputs: Inputs, name: str = "purchases"
) -> DataFrame:
    """Load typed, deduplicated purchases with time features."""
    return with_time_features(clean_purchases(read_input(spark, inputs, name)))


def load_geolocated_purchases(
    spark: SparkSession, inputs: Inputs, name: str = "purchases"
) -> DataFrame:
    """Load deduplicated purchases with time features and country."""
    return load_country_lookup(spark, inputs).locate(
        load_distinct_purchases(spark, inputs, name)
    )


def purchase_features(
    spark: SparkSession, inputs: Inputs, name: str = "purchases"
) -> DataFrame:
    """Load the unscaled model features of each purchase."""
    return derive_features(
        read_input(spark, inputs, name), load_country_lookup(spark, inputs)
    )


def load_features_without_country(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load unscaled purchase features without the country, for jobs that need no IP ranges."""
    return derive_features(read_input(spark, inputs, "purchases"))


def card_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load deduplicated card payments."""
    return clean_card_payments(read_input(spark, inputs, "card_payments"))


def load_transaction_labels(
    spark: SparkSession, inputs: Inputs
) -> dict[str, DataFrame]:
    """Load the key and label of each distinct transaction, keyed by dataset name."""
    transactions = {
        ECOMMERCE: load_distinct_purchases(spark, inputs),
        CARD: card_payments(spark, inputs),
    }
    return {dataset: df.select(KEY, LABEL) for dataset, df in transactions.items()}


def load_model_features(spark: SparkSession, inputs: Inputs, dataset: str) -> DataFrame:
    """Load the key, label and unscaled model inputs of a dataset's distinct transactions."""
    loader = purchase_features if dataset == ECOMMERCE else card_payments
    return loader(spark, inputs).select(KEY, LABEL, *MODEL_INPUTS[dataset].columns)


def load_split_features(spark: SparkSession, inputs: Inputs, dataset: str) -> DataFrame:
    """Load model features, materialize them for reuse and assign the train/test split."""
    return with_split(materialize(load_model_features(spark, inputs, dataset)))


def load_saved_model(
    spark: SparkSession, inputs: Inputs, dataset: str, listed: Sequence[str] = ()
) -> TreeModel:
    """Load a dataset's model from ``saved_trees``, passing ``listed`` to ``TreeModel.load``."""
    nodes_df = read_input(spark, inputs, "saved_trees")
    return TreeModel.load(nodes_df, dataset, MODEL_INPUTS[dataset], listed)
