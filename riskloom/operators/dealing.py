"""Stratified random splits of exact sizes, without sorting or shuffling the rows.

Each row's key is hashed to 64 bits, so the first n rows of a stratum are those whose hash is at or
below a cutoff. Cutoffs are found by radix selection: each pass counts hashes by a longer prefix,
only within buckets that contain a cutoff. Assigning a split is then a per-row comparison.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit, shiftright, when

from riskloom.operators.summaries import collect_summary

SplitSizes = Mapping[int, list[int]]

_HASH_BITS = 64
_BITS_PER_PASS = 12


class _Bucket(NamedTuple):
    """The number of hashes in a stratum that share a bit prefix."""

    stratum: int
    prefix: int
    size: int


@dataclass(frozen=True)
class _Cutoff:
    """A split boundary: the ``rank``-th of the ``size`` hashes that start with ``prefix``."""

    stratum: int
    rank: int
    prefix: int | None = None
    unknown_bits: int = _HASH_BITS
    size: int = 0

    def narrow(self, buckets: list[_Bucket], unknown_bits: int) -> "_Cutoff":
        """Extend the known prefix using finer-grained buckets, which must be sorted."""
        rank = self.rank
        new_bits = self.unknown_bits - unknown_bits
        for stratum, prefix, size in buckets:
            if stratum == self.stratum and self.prefix in (None, prefix >> new_bits):
                if rank <= size:
                    return _Cutoff(stratum, rank, prefix, unknown_bits, size)
                rank -= size
        raise RuntimeError("The rows changed while they were being dealt.")


def assign_stratified_splits(
    df: DataFrame,
    stratum: Column,
    get_sizes: Callable[[Counter[int]], SplitSizes],
    row_hash: Column,
) -> tuple[Column, SplitSizes]:
    """Assign each stratum's rows to splits of exact sizes, ordered by their unique hashes.

    ``get_sizes`` maps the row counts per stratum to the split sizes per stratum. Returns an
    expression for each row's zero-based split index, along with the split sizes.
    """
    hashes_df = df.select(stratum.alias("stratum"), row_hash.alias("draw"))
    buckets = _count_buckets(hashes_df, _HASH_BITS - _BITS_PER_PASS)
    counts = Counter()
    for bucket in buckets:
        counts[bucket.stratum] += bucket.size
    split_sizes = get_sizes(counts)

    bounds = {key: list(accumulate(sizes[:-1])) for key, sizes in split_sizes.items()}
    targets = [
        _Cutoff(key, end)
        for key in bounds
        for end in bounds[key]
        if 0 < end < counts[key]
    ]
    cutoffs = _find_cutoffs(hashes_df, targets, buckets)

    def split_index_expr(key: int) -> Column:
        empty_leading_splits = lit(bounds[key].count(0))
        above_cutoffs = [
            row_hash > cutoff.prefix for cutoff in cutoffs if cutoff.stratum == key
        ]
        return sum(
            (is_above.cast("int") for is_above in above_cutoffs), empty_leading_splits
        )

    return (
        coalesce(
            *[when(stratum == key, split_index_expr(key)) for key in bounds], lit(0)
        ),
        split_sizes,
    )


def _find_cutoffs(
    hashes_df: DataFrame, targets: list[_Cutoff], buckets: list[_Bucket]
) -> list[_Cutoff]:
    """Refine the cutoffs from the first pass's buckets until each prefix is a full hash."""
    unknown_bits = _HASH_BITS - _BITS_PER_PASS
    cutoffs = [cutoff.narrow(buckets, unknown_bits) for cutoff in targets]
    while cutoffs and unknown_bits > 0:
        candidates_df = _filter_near_cutoffs(hashes_df, cutoffs, unknown_bits)
        fits_one_pass = max(cutoff.size for cutoff in cutoffs) <= 2**_BITS_PER_PASS
        unknown_bits = 0 if fits_one_pass else max(unknown_bits - _BITS_PER_PASS, 0)
        buckets = _count_buckets(candidates_df, unknown_bits)
        cutoffs = [cutoff.narrow(buckets, unknown_bits) for cutoff in cutoffs]
    return cutoffs


def _count_buckets(hashes_df: DataFrame, unknown_bits: int) -> list[_Bucket]:
    prefix = shiftright("draw", unknown_bits).alias("prefix")
    counts_df = hashes_df.groupBy("stratum", prefix).agg(count("*").alias("size"))
    return sorted(
        _Bucket(**row)
        for row in collect_summary(counts_df, "buckets of draws").to_pylist()
    )


def _filter_near_cutoffs(
    hashes_df: DataFrame, cutoffs: list[_Cutoff], unknown_bits: int
) -> DataFrame:
    """Keep the hashes in buckets that contain a cutoff.

    The first filter depends only on the key, so Spark pushes it down below deduplication.
    """
    prefix = f"shiftright(draw, {unknown_bits})"
    predicates = [f"(stratum = {c.stratum} AND {prefix} = {c.prefix})" for c in cutoffs]
    candidates_df = hashes_df.filter(
        expr(prefix).isin([cutoff.prefix for cutoff in cutoffs])
    )
    return candidates_df.filter(" OR ".join(predicates))
