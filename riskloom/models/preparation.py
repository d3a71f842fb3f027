"""Numeric scaling and one-hot encoding, as a persistable ``PipelineModel`` stage.

MLlib's built-in stages would produce a different model: its scaler uses the sample standard
deviation and rejects missing values, and its indexer cannot distinguish nulls from unseen
categories.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnull, lit, stddev_pop, struct, when

from riskloom.models.vocabulary import Vocabulary
from riskloom.operators.summaries import create_small_dataframe
from riskloom.operators.values import unpivot_numeric
from riskloom.operators.vectors import sparse_vector
from riskloom.session import run_concurrently
from riskloom.settings import (
    CARD_FEATURES,
    KEY,
    PURCHASE_CATEGORICAL_FEATURES,
    PURCHASE_NUMERIC_FEATURES,
)

_LAYOUT_SCHEMA = "position int, feature string, column_name string, category string, mean double, divisor double"


@dataclass(frozen=True)
class FeatureSet:
    """A model's numeric and categorical input columns."""

    numbers: tuple[str, ...]
    categories: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All input columns, numeric first."""
        return self.numbers + self.categories

    def fit(self, df: DataFrame) -> "FeaturePreparation":
        """Fit numeric means and population standard deviations, and the categorical vocabulary."""
        jobs = {"scaling": lambda: _fit_scaling(df, self.numbers)}
        if self.categories:
            jobs["vocabulary"] = lambda: Vocabulary.fit(
                df, self.categories, len(self.numbers)
            )
        fitted_params = run_concurrently(df.sparkSession, jobs)
        return FeaturePreparation(categories=self.categories, **fitted_params)


PURCHASE_INPUTS = FeatureSet(PURCHASE_NUMERIC_FEATURES, PURCHASE_CATEGORICAL_FEATURES)
CARD_INPUTS = FeatureSet(CARD_FEATURES)


class FeaturePreparation(Model, MLReadable, MLWritable):
    """A fitted scaler and one-hot encoder whose ``transform`` adds the ``features`` vector.

    The vector holds the scaled numeric features (0 if missing), followed by one-hot indicators for
    each categorical column. Each column's first category is dropped, so that category and unseen
    values are both encoded as all zeros.
    """

    scaling = Param(
        Params._dummy(), "scaling", "[column, mean, divisor] for each number"
    )
    categories = Param(Params._dummy(), "categories", "the categorical columns")

    def __init__(
        self,
        scaling: Sequence = (),
        categories: Sequence[str] = (),
        vocabulary: Vocabulary | None = None,
    ):
        super().__init__()
        self._set(scaling=list(scaling), categories=list(categories))
        self.vocabulary = vocabulary

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the vocabulary as a table alongside the parameters."""
        return _FeaturePreparationWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads a stage saved by ``write``."""
        return _FeaturePreparationReader(cls)

    def inputs(self) -> FeatureSet:
        """Return the columns this stage was fitted on."""
        return FeatureSet(
            tuple(self.scales()), tuple(self.getOrDefault(self.categories))
        )

    def scales(self) -> dict[str, tuple[float, float]]:
        """Return the mean and divisor for each numeric column."""
        return {
            name: (mean, divisor)
            for name, mean, divisor in self.getOrDefault(self.scaling)
        }

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.scales()) + (
            self.vocabulary.indicators if self.vocabulary else 0
        )

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return the source column and the scaling parameters or category for each vector index."""
        numeric_rows = [
            (name, name, None, *scale) for name, scale in self.scales().items()
        ]
        layout_df = create_small_dataframe(
            spark, [(i, *row) for i, row in enumerate(numeric_rows)], _LAYOUT_SCHEMA
        )
        if self.vocabulary:
            return layout_df.unionByName(
                self.vocabulary.features(), allowMissingColumns=True
            )
        return layout_df

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace numeric columns with their standardized values, leaving missing values null."""
        return df.withColumns(
            {
                name: expr(
                    f"(nanvl(double(`{name}`), NULL) - ({mean!r}D)) / {divisor!r}D"
                )
                for name, (mean, divisor) in self.scales().items()
            }
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add each one-hot index as ``<category>_position``, plus an ``unseen_values`` count."""
        categorical_cols = self.inputs().categories
        for name in categorical_cols:
            df = self.vocabulary.look_up(df, name)
        seen_flags = [f"_{name}_seen" for name in categorical_cols]
        unseen_count = sum((isnull(flag).cast("int") for flag in seen_flags), lit(0))
        return df.withColumn("unseen_values", unseen_count).drop(*seen_flags)

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Assemble the ``features`` vector from scaled and encoded columns.

        Feature names are included in the column metadata unless there are too many.
        """
        feature_set = self.inputs()
        numeric_values = _zero_filled_array(feature_set.numbers)
        vector = array_to_vector(numeric_values)
        indicator_names = []
        if self.vocabulary:
            active_indices = [
                col(f"{name}_position") for name in feature_set.categories
            ]
            vector = sparse_vector(self.width, numeric_values, active_indices)
            indicator_names = self.vocabulary.names
        attributes = {"num_attrs": self.width}
        if indicator_names is not None:
            indexed_names = enumerate([*feature_set.numbers, *indicator_names])
            attributes["attrs"] = {
                "numeric": [{"idx": i, "name": name} for i, name in indexed_names]
            }
        return encoded_df.select(
            "*", vector.alias("features", metadata={"ml_attr": attributes})
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_df = dataset.select(
            struct("*").alias("_unprepared"), KEY, *self.inputs().columns
        )
        return self.assemble(self.encode(self.scale(input_df))).select(
            "_unprepared.*", "features"
        )


class _FeaturePreparationWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.vocabulary:
            self.instance.vocabulary.table.write.parquet(f"{path}/vocabulary")


class _FeaturePreparationReader(DefaultParamsReader):
    def load(self, path: str) -> FeaturePreparation:
        preparation = super().load(path)
        if preparation.inputs().categories:
            preparation.vocabulary = Vocabulary.of(
                self.sparkSession.read.parquet(f"{path}/vocabulary")
            )
        return preparation


def assemble_scaled_features(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Replace numeric columns with a ``features`` array standardized on ``df`` (0 if missing)."""
    scaled_df = FeatureSet(tuple(numeric_cols)).fit(df).scale(df)
    return scaled_df.withColumn("features", _zero_filled_array(numeric_cols)).drop(
        *numeric_cols
    )


def _zero_filled_array(numeric_cols: Sequence[str]) -> Column:
    values = ", ".join(f"coalesce(`{name}`, 0D)" for name in numeric_cols)
    return expr(f"array({values})")


def _fit_scaling(df: DataFrame, numeric_cols: Sequence[str]) -> list[list]:
    """Compute ``[column, mean, divisor]`` for each numeric column.

    Constant columns are detected by min == max, since floating-point error can leave their
    standard deviation above 0.
    """
    is_constant = F.min("value") == F.max("value")
    by_feature = unpivot_numeric(df, numeric_cols).rows.groupBy("feature")
    stats_df = by_feature.agg(
        when(is_constant, F.min("value")).otherwise(avg("value")),
        when(is_constant | (stddev_pop("value") == 0), 1.0).otherwise(
            stddev_pop("value")
        ),
    )
    scaling_params = {
        numeric_cols[feature]: [mean, divisor]
        for feature, mean, divisor in stats_df.collect()
    }
    return [[name, *scaling_params.get(name, [0.0, 1.0])] for name in numeric_cols]
