"""Unpivot columns to long format so they can all be aggregated in a single scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from riskloom.scratch import materialize


@dataclass(frozen=True)
class FeatureValues:
    """Non-missing feature values in long format: ``feature``, ``value`` and the ``by`` columns.

    ``feature`` is an index into ``names``, because Spark groups, sorts and joins on integers
    several times faster than on strings.
    """

    rows: DataFrame
    names: tuple[str, ...]
    by: tuple[str, ...] = ()

    @property
    def groups(self) -> list[str]:
        """The grouping columns that identify each distribution."""
        return ["feature", *self.by]

    def followed_by(self, other: "FeatureValues") -> "FeatureValues":
        """Append the features of ``other``, offsetting their indices."""
        reindexed_df = other.rows.withColumn(
            "feature", col("feature") + len(self.names)
        )
        return replace(
            self,
            rows=self.rows.unionByName(reindexed_df),
            names=self.names + other.names,
        )

    def stored(self) -> "FeatureValues":
        """Materialize the values. Use when they are expensive to compute and read repeatedly."""
        return replace(self, rows=materialize(self.rows))

    def setting(self, settings_by_feature: Mapping[str, int]) -> Column:
        """Return a column that looks up the setting for each row's feature."""
        return get(lit([settings_by_feature[name] for name in self.names]), "feature")

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the feature indices in ``df`` with feature names."""
        names = lit(list(self.names)).cast("array<string>")
        return df.withColumn("feature", get(names, "feature"))


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    below: Mapping[str, float] | None = None,
) -> FeatureValues:
    """Unpivot columns as doubles, filtering by the exclusive upper bounds in ``below``."""

    def build_value_expr(name: str) -> str:
        has_limit = below and name in below
        return (
            f"IF(`{name}` < {below[name]}, `{name}`, NULL)"
            if has_limit
            else f"`{name}`"
        )

    long_df = _unpivot(
        df, [f"double({build_value_expr(name)})" for name in columns], by
    )
    return FeatureValues(long_df.filter("NOT isnan(value)"), tuple(columns), tuple(by))


def unpivot_text(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> FeatureValues:
    """Unpivot columns as strings."""
    long_df = _unpivot(df, [f"string(`{name}`)" for name in columns], by)
    return FeatureValues(long_df, tuple(columns), tuple(by))


def _unpivot(df: DataFrame, value_exprs: Sequence[str], by: Sequence[str]) -> DataFrame:
    long_df = df.selectExpr(
        *by, f"posexplode(array({', '.join(value_exprs)})) AS (feature, value)"
    )
    return long_df.filter("value IS NOT NULL")
