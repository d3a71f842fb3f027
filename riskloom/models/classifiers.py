"""Training, scoring and cross-validation of the two fraud classifiers with MLlib."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop

from riskloom.models.boosting import fit_boosted_trees
from riskloom.models.preparation import FeaturePreparation, FeatureSet
from riskloom.models.scoring import fraud_probability
from riskloom.operators.metrics import evaluate, predicted_class
from riskloom.operators.sampling import (
    balanced_weight,
    class_counts,
    positive_weight,
    with_fold,
)
from riskloom.operators.summaries import union_named_tables
from riskloom.scratch import checkpoint
from riskloom.session import run_concurrently
from riskloom.settings import NUM_FOLDS, FRAUD, KEY, LABEL, LEGIT, SEED

# Training runs hundreds of passes. Beyond the first few tasks, each gets just enough rows for its
# compute time to exceed the scheduling overhead, which keeps a large cluster fully utilized.
_INITIAL_TASKS = 8
_INITIAL_ROWS_PER_TASK = 5_000
_ROWS_PER_TASK = 25_000

# Up to this row count, per-pass startup overhead dominates boosting, and MLlib's is lower.
_FEW_ROWS = 150_000


def training_task_count(rows: int) -> int:
    """Return the number of training tasks, based only on the row count."""
    return max(
        math.ceil(rows / _ROWS_PER_TASK),
        min(rows // _INITIAL_ROWS_PER_TASK, _INITIAL_TASKS),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Feature vectors and labels partitioned for iterative training, with per-class row counts.

    The last ``indicators`` features are binary. ``core_share`` is the fraction of the cluster used
    by this fit when several run concurrently; it does not affect the model.
    """

    rows: DataFrame
    counts: Counter[int]
    indicators: int = 0
    core_share: float = 1.0

    @classmethod
    def of(cls, prepared_df: DataFrame, num_indicators: int = 0) -> "TrainingSet":
        """Repartition by key, sort within partitions and checkpoint the training rows.

        The partition count depends only on the row count, so sampling is deterministic across
        retries and cluster sizes.
        """
        counts = class_counts(prepared_df)
        if len(counts) < 2:
            raise ValueError(
                "Training needs rows of both classes, legitimate and fraudulent."
            )
        num_partitions = training_task_count(counts.total())
        # Drop the feature name metadata so it is not serialized with every task of every pass.
        vectors_df = prepared_df.select(KEY, LABEL, "features").withMetadata(
            "features", {}
        )
        sorted_df = vectors_df.repartition(num_partitions, KEY).sortWithinPartitions(
            KEY
        )
        return cls(checkpoint(sorted_df), counts, num_indicators)


@dataclass(frozen=True)
class Logistic:
    """Logistic regression minimizing total log loss plus ``penalty`` / 2 * squared L2 norm."""

    balance_classes: bool = True
    penalty: float = 1.0
    max_iterations: int = 1_000

    def fit(self, training_set: TrainingSet) -> Model:
        """Fit to convergence. MLlib averages the loss, so divide the penalty by the row count."""
        weight = (
            balanced_weight(training_set.counts) if self.balance_classes else lit(1.0)
        )
        return LogisticRegression(
            labelCol=LABEL,
            weightCol="weight",
            regParam=self.penalty / training_set.counts.total(),
            standardization=False,
            maxIter=self.max_iterations,
            tol=1e-9,
        ).fit(training_set.rows.withColumn("weight", weight))


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss, upweighting fraud rows to balance the classes."""

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = SEED

    def fit(self, training_set: TrainingSet) -> Model:
        """Fit the trees, checkpointing intermediate predictions to the shared directory."""
        if training_set.counts.total() > _FEW_ROWS:
            legit_count, fraud_count = class_sizes = (
                training_set.counts[LEGIT],
                training_set.counts[FRAUD],
            )
            class_weights = (1.0, legit_count / fraud_count)
            estimator = self.estimator()
            return fit_boosted_trees(
                training_set.rows,
                estimator,
                class_sizes,
                class_weights,
                training_set.indicators,
                training_set.core_share,
            )
        weighted_df = training_set.rows.withColumn(
            "weight", positive_weight(training_set.counts)
        )
        return self.estimator().fit(weighted_df)

    def estimator(self) -> GBTClassifier:
        """Return a ``GBTClassifier`` configured with these hyperparameters."""
        return GBTClassifier(
            labelCol=LABEL,
            weightCol="weight",
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
        )


Learner = Logistic | Boosting


def prepare_training(
    rows: DataFrame, feature_set: FeatureSet
) -> tuple[FeaturePreparation, TrainingSet]:
    """Fit the feature preparation on the training rows only, then transform them."""
    preparation = feature_set.fit(rows)
    num_indicators = preparation.width - len(feature_set.numbers)
    return preparation, TrainingSet.of(preparation.transform(rows), num_indicators)


def train(
    rows: DataFrame, feature_set: FeatureSet, learner: Learner, core_share: float = 1.0
) -> PipelineModel:
    """Fit a pipeline of feature preparation and a classifier on unscaled features."""
    preparation, training_set = prepare_training(rows, feature_set)
    return PipelineModel(
        [preparation, learner.fit(replace(training_set, core_share=core_share))]
    )


def predict(model: Transformer, rows: DataFrame) -> DataFrame:
    """Add fraud ``probability`` and ``prediction`` columns using any MLlib classifier.

    ``probability`` is null if the classifier does not output one.
    """
    scored_df = model.transform(rows)
    if "probability" in scored_df.columns:
        scored_df = scored_df.withColumn(
            "probability", fraud_probability(rows.sparkSession, model)
        )
        prediction = predicted_class("probability")
    else:
        scored_df = scored_df.withColumn("probability", lit(None).cast("double"))
        prediction = col("prediction").cast("int")
    return scored_df.select(
        *rows.columns, "probability", prediction.alias("prediction")
    )


def evaluate_predictions(
    predictions_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate ``predict`` output. Both area-under-curve metrics are null without probabilities."""
    return evaluate(predictions_df.withColumnRenamed("probability", "score"), by)


def cross_validate(
    rows: DataFrame,
    feature_set: FeatureSet,
    learner: Learner,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Run stratified k-fold cross-validation and return the average precision per fold.

    The feature preparation is refitted for each fold, and the folds are trained concurrently.
    """
    folds_df = with_fold(rows, num_folds)

    def predict_held_out_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        model = train(
            folds_df.filter(~is_held_out), feature_set, learner, 1 / num_folds
        )
        return predict(model, folds_df.filter(is_held_out).drop("fold"))

    jobs = {fold: partial(predict_held_out_fold, fold) for fold in range(num_folds)}
    global_window = Window.partitionBy()
    return evaluate_predictions(
        union_named_tables("fold", run_concurrently(rows.sparkSession, jobs)), ["fold"]
    ).select(
        "fold",
        F.sum("cases").over(global_window).alias("train_rows"),
        F.sum("frauds").over(global_window).alias("train_frauds"),
        col("cases").alias("fold_rows"),
        col("frauds").alias("fold_frauds"),
        "average_precision",
        avg("average_precision").over(global_window).alias("mean_average_precision"),
        stddev_pop("average_precision")
        .over(global_window)
        .alias("std_average_precision"),
    )
