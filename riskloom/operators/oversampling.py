"""Class balancing by synthetic minority oversampling (SMOTE: Chawla et al., 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.draws import random_int_below, random_fraction
from riskloom.operators.joins import estimate_table_bytes, lookup_join
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.ordering import number_rows
from riskloom.operators.sampling import class_counts
from riskloom.operators.vectors import interpolate_vectors
from riskloom.scratch import materialize
from riskloom.settings import KEY, LABEL, NUM_NEIGHBOURS, SEED

# Columns that record how each synthetic row was generated.
_PROVENANCE_COLUMN_TYPES = {
    "row_no": "bigint",
    "base_id": "bigint",
    "neighbour_id": "bigint",
    "fraction": "double",
}


def oversample(
    df: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    reach: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Add ``synthetic`` rows until the minority class matches the size of the majority class.

    ``df`` must have unique keys, the label and a ``features`` array or vector. Each synthetic row
    has a null key and a 1-based ``row_no``, and is interpolated by a random ``fraction`` between a
    random minority row (``base_id``) and one of its nearest neighbours (``neighbour_id``). ``reach``
    is passed to ``nearest_neighbours``. No rows are added to balanced or single-class input.
    """
    null_provenance = [
        f"{dtype}(NULL) AS {name}" for name, dtype in _PROVENANCE_COLUMN_TYPES.items()
    ]
    original_df = df.selectExpr("false AS synthetic", *null_provenance, "*")
    counts = class_counts(df)
    if len(set(counts.values())) < 2:
        return original_df
    (_, majority_count), (minority_label, minority_count) = counts.most_common()
    if minority_count < 2:
        raise ValueError(
            f"Oversampling needs at least two rows of class {minority_label}, but it has one."
        )

    num_neighbours = min(num_neighbours, minority_count - 1)
    segment_id = (
        random_int_below(
            minority_count * num_neighbours, "id", "oversampling segment", seed
        )
        + 1
    )
    samples = df.sparkSession.range(1, majority_count - minority_count + 1).select(
        lit(True).alias("synthetic"),
        col("id").alias("row_no"),
        lit(minority_label).alias(LABEL),
        segment_id.alias("segment"),
        random_fraction("id", "oversampling fraction", seed).alias("fraction"),
    )
    minority_points = materialize(
        df.filter(col(LABEL) == minority_label).select(KEY, "features")
    )
    synthetic_df = _interpolate(samples, minority_points, num_neighbours, reach)
    return original_df.unionByName(synthetic_df, allowMissingColumns=True)


def _interpolate(
    samples: DataFrame, points: DataFrame, num_neighbours: int, reach: float
) -> DataFrame:
    """Interpolate synthetic features along the sampled point-to-neighbour segments.

    Segments are numbered so that a single random integer selects both endpoints.
    """
    pairs = nearest_neighbours(points, num_neighbours, reach).withColumnRenamed(
        KEY, "base_id"
    )
    numbered_pairs = number_rows(pairs, ["base_id", "place"], "segment").drop(
        "place", "distance"
    )

    segments = numbered_pairs
    points_bytes = estimate_table_bytes(points)
    for endpoint in ("base", "neighbour"):
        endpoint_df = points.toDF(f"{endpoint}_id", endpoint)
        segments = lookup_join(
            segments,
            endpoint_df,
            [f"{endpoint}_id"],
            points_bytes,
            spread_by="segment",
            like=numbered_pairs,
        )
    segments_bytes = 2 * num_neighbours * points_bytes
    joined_df = lookup_join(
        samples, segments, ["segment"], segments_bytes, spread_by="row_no"
    )
    interpolated = interpolate_vectors(
        "base", "neighbour", "fraction", points.schema["features"].dataType
    )
    return joined_df.withColumn("features", interpolated).drop(
        "segment", "base", "neighbour"
    )
