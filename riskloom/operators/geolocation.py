"""IP-to-country lookup using a bucketed range join.

A join on ``BETWEEN`` alone would compare every transaction with every range. The ranges are
therefore split into disjoint segments, each keyed by the fixed-width address blocks it overlaps.
A transaction hash-joins on its block and matches at most one segment, so the join never duplicates
transactions and does not shuffle them as long as the segments can be broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_first, expr

from riskloom.functions.addresses import ADDRESS_COUNT
from riskloom.operators.joins import estimate_table_bytes, lookup_join
from riskloom.scratch import materialize
from riskloom.settings import KEY, UNKNOWN_COUNTRY

# (inclusive start address, exclusive stop address, country)
IpRange = tuple[int, int, str | None]

_LOWER = "lower_bound_ip_address"
_UPPER = "upper_bound_ip_address"
_BLOCK_BITS = 14
_BLOCKS = ADDRESS_COUNT >> _BLOCK_BITS
_REGION_WIDTH = 2**26
_SEGMENT_SCHEMA = pa.schema(
    {"_start": pa.int64(), "_stop": pa.int64(), "_country": pa.string()}
)
_SEGMENT_BYTES = 56
_SEGMENTS_PER_BATCH = 10_000
_COUNTRY_EXPR = f"coalesce(_country, '{UNKNOWN_COUNTRY}') AS country"


@dataclass(frozen=True)
class CountryLookup:
    """A lookup table of disjoint IP segments, with its estimated size."""

    segments: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, ip_ranges: DataFrame) -> "CountryLookup":
        """Build the lookup from IP ranges, ignoring those with null or inverted bounds.

        Overlaps are resolved by highest lower bound, then lowest upper bound, then the country
        that sorts first.
        """
        blocks = f"sequence({_clamped_block_expr('_start')}, {_clamped_block_expr('_stop - 1')})"
        segments = _build_disjoint_segments(ip_ranges).selectExpr(
            "*", f"explode({blocks}) AS _block"
        )
        return cls(segments, _estimate_segments_bytes(ip_ranges))

    def stored(self) -> "CountryLookup":
        """Materialize the segments so a stream does not recompute them in every micro-batch."""
        return replace(self, segments=materialize(self.segments))

    def locate(self, rows: DataFrame, address: str = "ip_address_int") -> DataFrame:
        """Add the ``country`` for each row's integer IP address, or 'Unknown' if no range matches."""
        block_expr = f"shiftright({address}, {_BLOCK_BITS})"
        if rows.isStreaming:
            # A stream cannot be sampled for hot keys, so salt null addresses to avoid skew.
            block_expr = f"coalesce({block_expr}, -1 - pmod({KEY}, {_BLOCKS}))"
        keyed_df = rows.selectExpr("*", f"{block_expr} AS _block")
        in_range = expr(f"_start <= {address} AND {address} < _stop")
        joined_df = lookup_join(
            keyed_df, self.segments, ["_block"], self.size_bytes, condition=in_range
        )
        return joined_df.selectExpr(
            "* EXCEPT (_block, _start, _stop, _country)", _COUNTRY_EXPR
        )


def locate_by_lower_bound(
    rows: DataFrame, ip_ranges: DataFrame, address: str = "ip_address_int"
) -> DataFrame:
    """Add ``matched_lower_bound`` and ``country`` using the legacy rule that ignores upper bounds.

    An address matches the highest lower bound strictly below it, falling back to the lowest bound.
    A null address matches the highest bound. The rule is kept to reproduce and audit past results.
    """
    lower_condition = (
        f"_is_least OR {address} IS NULL OR {address} > matched_lower_bound"
    )
    upper_condition = f"_next IS NULL OR {address} <= _next"
    segments = _build_lower_bound_segments(ip_ranges)
    return lookup_join(
        rows.selectExpr("*", f"{_clamped_block_expr(address)} AS _block"),
        segments,
        ["_block"],
        estimate_table_bytes(segments),
        condition=expr(lower_condition) & expr(upper_condition),
    ).selectExpr("* EXCEPT (_block, _next, _is_least, _country)", _COUNTRY_EXPR)


def _clamped_block_expr(address_expr: str) -> str:
    """Return SQL for an address's block, clamped to the valid range; null maps to the last block."""
    return f"greatest(0L, least(shiftright({address_expr}, {_BLOCK_BITS}), {_BLOCKS - 1}L))"


def _estimate_segments_bytes(ip_ranges: DataFrame) -> int:
    """Estimate the size of the segment table as the smaller of two upper bounds.

    Every segment starts at a range endpoint or a block boundary, so the first bound counts each
    range's endpoints and blocks. That greatly overestimates wide, overlapping ranges, for which
    the maximum segment count times the largest row size is tighter.
    """
    row_bytes = f"({_SEGMENT_BYTES} + zeroifnull(octet_length(country)))"
    blocks_crossed = (
        f"greatest({_clamped_block_expr(_UPPER)} - {_clamped_block_expr(_LOWER)}, 0)"
    )
    per_range_bound = f"sum(({blocks_crossed} + 2) * {row_bytes})"
    global_bound = f"(2 * count(*) + {_BLOCKS}) * max({row_bytes})"
    valid_ranges = ip_ranges.filter(f"{_LOWER} <= {_UPPER}")
    return (
        valid_ranges.selectExpr(f"least({per_range_bound}, {global_bound})").first()[0]
        or 0
    )


def _build_disjoint_segments(ip_ranges: DataFrame) -> DataFrame:
    """Split ranges at region boundaries, then sort and resolve overlaps within each region."""
    clamped_ranges = ip_ranges.filter(f"{_LOWER} <= {_UPPER}").selectExpr(
        "*",
        f"greatest({_LOWER}, 0) AS low",
        f"least({_UPPER}, {ADDRESS_COUNT - 1}) AS high",
    )
    regions = f"explode(sequence(low - low % {_REGION_WIDTH}, high, {_REGION_WIDTH})) AS region"
    ascending_priority = [_LOWER, desc(_UPPER), desc_nulls_first("country")]
    return (
        clamped_ranges.filter("low <= high")
        .selectExpr("*", regions)
        .repartition("region")
        .sortWithinPartitions("region", *ascending_priority)
        .selectExpr(
            "greatest(low, region) AS _start",
            f"least(high + 1, region + {_REGION_WIDTH}) AS _stop",
            "country AS _country",
        )
        .mapInArrow(_sweep_ranges, "_start bigint, _stop bigint, _country string")
    )


def _sweep_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = _resolve_overlaps(
        row for batch in batches for row in zip(*batch.to_pydict().values())
    )
    while chunk := list(islice(segments, _SEGMENTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_SEGMENT_SCHEMA)


def _resolve_overlaps(ranges: Iterable[IpRange]) -> Iterator[IpRange]:
    """Yield disjoint segments from ranges sorted by start; later ranges take precedence."""
    stack, position = [], 0
    for start, stop, country in chain(ranges, [(ADDRESS_COUNT, ADDRESS_COUNT, None)]):
        for active_stop, active_country in reversed(stack):
            if position >= start:
                break
            yield position, min(active_stop, start), active_country
            position = active_stop
        # Ranges that end no later than the new one are fully superseded from here on.
        while stack and stack[-1][0] <= stop:
            stack.pop()
        stack.append((stop, country))
        position = start


def _build_lower_bound_segments(ip_ranges: DataFrame) -> DataFrame:
    """Extend each lower bound to the next, which is in the same block or first in a later block."""
    bounds = (
        ip_ranges.selectExpr(
            f"{_LOWER} AS bound", f"{_clamped_block_expr(_LOWER)} AS home", "country"
        )
        .filter("bound IS NOT NULL")
        .groupBy("home", "bound")
        .agg(expr("min(country) AS _country"))
    )
    block_min_bounds = (
        bounds.groupBy("home")
        .agg(expr("min(bound) AS head"))
        .selectExpr(
            "home",
            "lead(head) OVER (ORDER BY home) AS next_head",
            "first(head) OVER (ORDER BY home) AS least_bound",
        )
    )
    first_block = "IF(_is_least, 0L, home)"
    last_block = _clamped_block_expr("_next")
    return (
        bounds.join(block_min_bounds, "home")
        .selectExpr(
            "home",
            "bound AS matched_lower_bound",
            "_country",
            "coalesce(lead(bound) OVER (PARTITION BY home ORDER BY bound), next_head) AS _next",
            "bound = least_bound AS _is_least",
        )
        .selectExpr(
            "* EXCEPT (home)",
            f"explode(sequence({first_block}, {last_block})) AS _block",
        )
    )
