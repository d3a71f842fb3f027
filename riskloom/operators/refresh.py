"""Incremental refresh of a stored feature table from a batch of new and corrected purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from riskloom.operators.features import (
    COUNT_FEATURE_KEYS,
    FEATURE_TABLE_COLUMNS,
    select_feature_columns,
)
from riskloom.operators.joins import (
    broadcast_if_fits,
    estimate_table_bytes,
    lookup_join,
)
from riskloom.scratch import materialize
from riskloom.settings import KEY, LABEL


def upsert_features(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Upsert deduplicated purchases, with their country and time features, into a feature table.

    Existing keys take the batch's values but keep their label. ``change_kind`` marks each row as
    inserted, replaced, recounted or unchanged. One column-pruned scan finds the rows to replace
    and the counts to update. A second scan rewrites the table, without a shuffle if the batch is
    small.
    """
    batch_df = materialize(select_feature_columns(batch_df).drop(LABEL))
    existing_counts = existing_df.select(
        KEY, LABEL, *COUNT_FEATURE_KEYS, *COUNT_FEATURE_KEYS.values()
    )
    affected_df = materialize(
        _nullify_unused_values(find_affected_rows(existing_counts, batch_df)).distinct()
    )
    replaced_df = affected_df.filter(isnotnull(KEY))

    labels = replaced_df.select(KEY, LABEL, lit("replaced").alias("change_kind"))
    upserts_df = batch_df.join(labels, KEY, "left").fillna({"change_kind": "inserted"})
    unmatched_df = existing_df.join(
        broadcast_if_fits(replaced_df.select(KEY)), KEY, "left_anti"
    )

    merged_df = unmatched_df.unionByName(upserts_df, allowMissingColumns=True)
    combined_df = existing_df.unionByName(batch_df, allowMissingColumns=True)
    for count_col, key in COUNT_FEATURE_KEYS.items():
        counts = materialize(
            _compute_updated_counts(affected_df, batch_df, key, count_col)
        )
        recounted = when(col("_count") != col(count_col), "recounted")
        updates = {
            count_col: coalesce("_count", count_col),
            "change_kind": coalesce("change_kind", recounted),
        }
        joined_df = lookup_join(
            merged_df, counts, [key], estimate_table_bytes(counts), like=combined_df
        )
        merged_df = joined_df.withColumns(updates).drop("_count")
    return merged_df.select(*FEATURE_TABLE_COLUMNS, "change_kind").fillna(
        {"change_kind": "unchanged"}
    )


def find_affected_rows(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the existing purchases that match the batch on key, user or device.

    The ``replaced``, ``shares_user_id`` and ``shares_device_id`` flags show which of these matched.
    """
    flags = {KEY: "replaced"} | {
        key: f"shares_{key}" for key in COUNT_FEATURE_KEYS.values()
    }
    size_bytes = estimate_table_bytes(batch_df.select(*flags))
    flagged_df = existing_df
    for key, flag in flags.items():
        batch_keys = batch_df.select(key, lit(True).alias(flag)).distinct()
        flagged_df = lookup_join(
            flagged_df, batch_keys, [key], size_bytes, like=existing_df
        )
    return flagged_df.filter(" OR ".join(flags.values())).fillna(
        False, list(flags.values())
    )


def _nullify_unused_values(affected_df: DataFrame) -> DataFrame:
    """Null out values the merge does not need, so that a hot device's rows can be deduplicated."""
    conditions = dict.fromkeys((KEY, LABEL), "replaced")
    for name, key in COUNT_FEATURE_KEYS.items():
        conditions |= dict.fromkeys((key, name), f"replaced OR shares_{key}")
    return affected_df.selectExpr(
        *[f"IF({conditions[name]}, {name}, NULL) AS {name}" for name in conditions]
    )


def _compute_updated_counts(
    affected_df: DataFrame, batch_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Return the post-merge ``_count`` of each user or device that gains or loses a purchase."""
    previous_counts = affected_df.selectExpr(
        key, f"{count_col} AS _before", f"-int({KEY} IS NOT NULL) AS _change"
    )
    deltas = previous_counts.union(batch_df.selectExpr(key, "0L", "1")).filter(
        isnotnull(key)
    )
    return deltas.groupBy(key).agg(
        (F.max("_before") + F.sum("_change")).alias("_count")
    )
