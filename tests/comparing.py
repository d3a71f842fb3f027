"""Helpers for collecting Spark and DuckDB results and comparing them regardless of row order."""

from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from riskloom import limits
from riskloom.plans.definitions import sql_definitions
from riskloom.sources.schemas import INPUT_SCHEMAS

SQL_DEFINITIONS = sql_definitions()


def force_large_scale_paths(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small test datasets exercise the large-scale code paths."""
    monkeypatch.setattr(limits, "TASK_ROWS", 25)
    monkeypatch.setattr(limits, "TOP_ROWS", 25)
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 0)


@cache
def defined(folder: str, name: str) -> pa.Table:
    """Use DuckDB to evaluate the named SQL definition or read the named input table."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(SQL_DEFINITIONS.get(name, f"FROM {name}")))


def get_reference_frame(folder: str, name: str) -> pd.DataFrame:
    """Return the deduplicated result of ``defined``, indexed and sorted by transaction key."""
    return (
        defined(folder, name)
        .to_pandas()
        .drop_duplicates()
        .set_index("txn_id")
        .sort_index()
    )


def collect_as_pandas(
    df: DataFrame, index: str | list[str] | None = None
) -> pd.DataFrame:
    pandas_df = df.toArrow().to_pandas()
    return (
        pandas_df.set_index(index, verify_integrity=True).sort_index()
        if index
        else pandas_df
    )


def collect_feature_matrix(df: DataFrame, key: str = "txn_id") -> pd.DataFrame:
    """Expand the ``features`` vectors into a matrix, indexed and sorted by key."""
    vectors_by_key = {row[key]: row.features.toArray() for row in df.collect()}
    return pd.DataFrame(
        list(vectors_by_key.values()), list(vectors_by_key)
    ).sort_index()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-10, err_msg=field.name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), field.name
