"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Tokens are summed per cell, i.e. per combination of margin values. Iterative proportional fitting,
or raking (Deming and Stephan, 1940), then scales the cell weights to each margin in turn until they
converge. A cell's weight, capped at 1, is the sampling probability of its documents. Cells stay in
a DataFrame throughout, so margins can have any cardinality. Only built-in Spark functions are used.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.functions.draws import random_fraction
from riskloom.llm.corpus import row_key
from riskloom.operators.joins import (
    broadcast_if_fits,
    estimate_table_bytes,
    lookup_join,
    estimate_row_bytes,
)
from riskloom.scratch import materialize
from riskloom.settings import SEED

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """A document attribute and the target distribution of sampled tokens over its values.

    ``weights`` maps values to relative shares, with ``None`` for null; omitted values are never
    sampled. Without weights, a value's share is proportional to its token count raised to
    ``exponent``: 1 preserves the corpus distribution and 0 makes it uniform.
    """

    value: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0


@dataclass(frozen=True)
class RakingConfig:
    """Raking settings. ``fraction`` is the expected share of eligible tokens to sample.

    Fitting stops when a sweep over all margins changes at most a ``tolerance`` fraction of the
    sample, or after ``max_sweeps``.
    """

    fraction: float = 0.6
    tolerance: float = 1e-3
    max_sweeps: int = 30
    seed: int = SEED

    def __post_init__(self):
        if not 0 < self.fraction <= 1 or self.max_sweeps < 1:
            raise ValueError("Needs 0 < fraction <= 1 and at least one sweep.")


def compute_sampling_probabilities(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    token_count: Column,
    config: RakingConfig = RakingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, margin values, ``n_tokens``, ``probability`` and ``selected``.

    Sampling is without replacement. A value with too few tokens for its share is sampled in full,
    and the shortfall is redistributed proportionally among the others. If margins conflict, the
    last one takes precedence and a warning is logged.

    Null is treated as a regular value. Documents with a zero or null token count are never sampled.
    Selection uses a hash of id and text, so it is independent of partitioning, works without an id
    and gives duplicate rows the same result. Other columns are ignored, and empty input produces an
    empty result.
    """
    value_columns = [
        col(f"value_{index}").alias(name) for index, name in enumerate(margins)
    ]
    with_selection = _with_sample_selection(docs, margins, token_count, config)
    return with_selection.select(
        "doc.doc_id", *value_columns, "n_tokens", "probability", "selected"
    )


def sample_documents(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    token_count: Column,
    config: RakingConfig = RakingConfig(),
) -> DataFrame:
    """Return the rows selected by ``compute_sampling_probabilities``.

    All input columns are preserved, regardless of their names.
    """
    return (
        _with_sample_selection(docs, margins, token_count, config)
        .filter("selected")
        .select("doc.*")
    )


def _with_sample_selection(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    token_count: Column,
    config: RakingConfig,
) -> DataFrame:
    margin_list = list(margins.values())
    value_columns = {
        f"value_{index}": _cast_to_string(margin.value)
        for index, margin in enumerate(margin_list)
    }
    annotated = docs.select(
        struct("*").alias("doc"),
        *[value.alias(name) for name, value in value_columns.items()],
        greatest(token_count.cast("bigint"), lit(0)).alias("n_tokens"),
        xxhash64(*row_key()).alias("draw_key"),
    ).withColumn("cell", array(*value_columns))

    cells = materialize(
        annotated.groupBy("cell").agg(F.sum("n_tokens").alias("tokens"))
    )
    weights = _rake(_filter_eligible_cells(cells, margin_list), margin_list, config)
    size_bytes = estimate_table_bytes(weights)
    weighted = lookup_join(
        annotated, weights, ["cell"], size_bytes, spread_by="draw_key"
    )
    probability = expr("if(n_tokens > 0, least(zeroifnull(weight), 1d), 0d)")
    is_selected = random_fraction("draw_key", "mixing", config.seed) < probability
    return weighted.withColumns({"probability": probability, "selected": is_selected})


def _cast_to_string(column: Column | str) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("string")


def _target_share(margin: Margin, value: Column, token_count: Column) -> Column:
    """Return a value's unnormalized target share within its margin."""
    if margin.weights is None:
        return F.pow(token_count, lit(margin.exponent))
    value_weights = {
        name: float(weight)
        for name, weight in margin.weights.items()
        if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(value_weights)).cast("array<string>"),
        lit(list(value_weights.values())).cast("array<double>"),
    )
    null_weight = when(isnull(value), float(margin.weights.get(None, 0)))
    return null_weight.otherwise(zeroifnull(try_element_at(weight_map, value)))


def _filter_eligible_cells(cells: DataFrame, margins: list[Margin]) -> DataFrame:
    """Keep cells with tokens and positive target shares; add a non-null ``key_<n>`` per margin."""
    for index, margin in enumerate(margins):
        value = col("cell")[index]
        eligible = cells.filter(_target_share(margin, value, col("tokens")) > 0)
        cells = eligible.withColumn(f"key_{index}", xxhash64(lit(index), value))
    return cells.filter("tokens > 0")


def _rake(cells: DataFrame, margins: list[Margin], config: RakingConfig) -> DataFrame:
    """Fit the ``weight`` of each ``cell``. Each sweep is materialized, which truncates lineage."""
    token_budget = config.fraction * (cells.agg(F.sum("tokens")).first()[0] or 0)
    cells = cells.withColumn("weight", lit(float(config.fraction)))
    if not token_budget:
        return cells.select("cell", "weight")

    targets = _compute_margin_targets(cells, margins, token_budget)
    bytes_by_margin = dict(
        targets.groupBy("margin").agg(F.sum(estimate_row_bytes(targets))).collect()
    )
    for index in range(len(margins)):
        margin_targets = targets.filter(col("margin") == index).selectExpr(
            f"key AS key_{index}", f"target AS target_{index}", "whole"
        )
        weight = when(col("whole"), math.inf).otherwise(col("weight"))
        with_targets = cells.join(
            broadcast_if_fits(margin_targets, bytes_by_margin[index]), f"key_{index}"
        )
        cells = with_targets.withColumn("weight", weight).drop("whole")
    cells = materialize(cells)

    for _ in range(config.max_sweeps):
        cells = cells.withColumns({"before": col("weight"), "gap": lit(0.0)})
        for index in range(len(margins)):
            cells = _scale_to_margin(cells, index, bytes_by_margin[index])
        cells = materialize(cells)
        token_delta, max_error = cells.selectExpr(
            "sum(tokens * abs(least(weight, 1) - least(before, 1)))", "max(gap)"
        ).first()
        if token_delta <= config.tolerance * token_budget:
            break
    if max_error > config.tolerance * token_budget:
        log.warning(
            "A target of the mix is missed by %.2f %% of the sample.",
            100 * max_error / token_budget,
        )
    return cells.select("cell", "weight")


def _compute_margin_targets(
    cells: DataFrame, margins: list[Margin], token_budget: float
) -> DataFrame:
    """Allocate the budget in each margin by water-filling, capped at each value's token count."""
    value = col("value")
    available_tokens = col("available")
    shares = array(
        *[_target_share(margin, value, available_tokens) for margin in margins]
    )
    margin_values = materialize(
        cells.select(posexplode("cell").alias("margin", "value"), "tokens")
        .groupBy("margin", "value")
        .agg(F.sum("tokens").alias("available"))
        .withColumn("share", shares[col("margin")])
    )
    scale_factors, n_capped = [0.0] * len(margins), -1
    while True:
        uncapped_target = lit(scale_factors)[col("margin")] * col("share")
        allocations = margin_values.withColumn(
            "target", least(uncapped_target, available_tokens)
        )
        allocations = allocations.withColumn(
            "whole", uncapped_target >= available_tokens
        )
        totals = allocations.groupBy("margin").agg(
            expr("count_if(whole) AS n_whole"),
            expr("sum(if(whole, available, 0)) AS taken"),
            expr("sum(if(whole, 0, share)) AS open_share"),
        )
        margin_totals, prev_n_capped = totals.collect(), n_capped
        n_capped = sum(row.n_whole for row in margin_totals)
        if n_capped <= prev_n_capped:
            join_key = xxhash64("margin", "value").alias("key")
            return allocations.select("margin", join_key, "target", "whole")
        for index, _, capped_tokens, uncapped_share in margin_totals:
            scale_factors[index] = (
                (token_budget - capped_tokens) / uncapped_share
                if uncapped_share
                else math.inf
            )


def _scale_to_margin(
    cells: DataFrame, margin_index: int, margin_bytes: int
) -> DataFrame:
    """Scale cell weights to each value's target. Only cells below the cap can cover a shortfall."""
    join_key = f"key_{margin_index}"
    totals = cells.groupBy(join_key).agg(
        expr(f"max(target_{margin_index}) AS target"),
        expr("sum(tokens * least(weight, 1)) AS reached"),
        expr("sum(if(weight < 1, tokens * weight, 0)) AS free"),
    )
    shortfall = "(target - reached)"
    adjustments = totals.selectExpr(
        join_key,
        f"1 + zeroifnull(try_divide({shortfall}, if({shortfall} > 0, free, reached))) AS factor",
        f"abs({shortfall}) AS off",
    )
    updated_columns = {
        "weight": col("weight") * col("factor"),
        "gap": greatest("gap", "off"),
    }
    with_adjustments = cells.join(
        broadcast_if_fits(adjustments, margin_bytes), join_key
    )
    return with_adjustments.withColumns(updated_columns).drop("factor", "off")
