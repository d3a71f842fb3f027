"""One-hot encoding vocabulary, stored as a table to support any cardinality."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    lit,
    posexplode,
    when,
)

from riskloom.operators.joins import estimate_table_bytes, lookup_join
from riskloom.operators.ordering import number_rows
from riskloom.operators.summaries import (
    SummaryTooLargeError,
    collect_summary,
    create_small_dataframe,
)
from riskloom.scratch import materialize

_VOCABULARY_SCHEMA = "column_name string, category string, position int"
_ROW_BYTES = 80


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from ``column_name`` and ``category`` to the ``position`` of a one-hot indicator.

    Categories are sorted by code point, nulls last, and the first category of each column has no
    indicator. ``names`` lists the indicators in order if there are few enough to collect.
    """

    table: DataFrame
    size_bytes: int
    indicators: int
    names: list[str] | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], first_position: int
    ) -> "Vocabulary":
        """Find the distinct categories and index their indicators from ``first_position``."""
        exploded = posexplode(array(*columns)).alias("column_no", "category")
        categories_df = df.select(exploded).distinct()
        try:
            collected = collect_summary(categories_df, "categories")
        except SummaryTooLargeError:
            return cls.of(
                materialize(
                    _assign_positions(
                        materialize(categories_df), columns, first_position
                    )
                )
            )
        entries, counts = [], Counter()
        for row in collected.sort_by(
            [(name, "ascending") for name in categories_df.columns]
        ).to_pylist():
            counts[column := columns[row["column_no"]]] += 1
            position = (
                first_position + len(entries) - len(counts)
                if counts[column] > 1
                else None
            )
            entries.append((column, row["category"], position))
        return cls._pinned(df, entries, collected.nbytes)

    @classmethod
    def of(cls, stored_df: DataFrame) -> "Vocabulary":
        """Load a stored ``table``. A small one is collected and no longer depends on its files."""
        try:
            collected = collect_summary(stored_df, "categories").sort_by("position")
        except SummaryTooLargeError:
            return cls(
                stored_df,
                estimate_table_bytes(stored_df),
                stored_df.agg(count("position")).first()[0],
            )
        return cls._pinned(
            stored_df, list(zip(*collected.to_pydict().values())), collected.nbytes
        )

    @classmethod
    def _pinned(
        cls, source_df: DataFrame, entries: list[tuple], text_bytes: int
    ) -> "Vocabulary":
        names = [
            column if category is None else f"{column}_{category}"
            for column, category, position in entries
            if position is not None
        ]
        table = create_small_dataframe(
            source_df.sparkSession, entries, _VOCABULARY_SCHEMA
        )
        return cls(table, text_bytes + _ROW_BYTES * len(entries), len(names), names)

    def features(self) -> DataFrame:
        """Return the indicators, named ``<column>_<category>``, or ``<column>`` for null."""
        feature = concat_ws("_", "column_name", "category").alias("feature")
        indicators_df = self.table.filter(isnotnull("position"))
        return indicators_df.select("position", feature, "column_name", "category")

    def look_up(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``<column>_position`` and a ``_<column>_seen`` flag (null for unseen categories)."""
        lookup_df = self.table.filter(col("column_name") == column).select(
            _null_safe_key("category").alias("_value"),
            col("position").alias(f"{column}_position"),
            lit(True).alias(f"_{column}_seen"),
        )
        keyed_df = df.withColumn("_value", _null_safe_key(column))
        return lookup_join(keyed_df, lookup_df, ["_value"], self.size_bytes).drop(
            "_value"
        )


def _null_safe_key(column: str) -> Column:
    return coalesce(concat(lit("="), column), lit("null"))


def _assign_positions(
    df: DataFrame, columns: Sequence[str], first_position: int
) -> DataFrame:
    counts = dict(df.groupBy("column_no").count().collect())
    offsets = [
        first_position + sum(counts[j] - 1 for j in range(i))
        for i in range(len(columns))
    ]
    column_index = col("column_no")
    rank = col("number")
    return number_rows(
        df, [asc_nulls_last("category")], "number", ["column_no"]
    ).select(
        lit(list(columns))[column_index].alias("column_name"),
        "category",
        when(rank > 1, lit(offsets)[column_index] + rank - 2)
        .cast("int")
        .alias("position"),
    )
