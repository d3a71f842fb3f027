"""Test both country lookups on heavily overlapping IP ranges against a linear scan."""

import random

import pytest

from riskloom.operators.geolocation import CountryLookup, locate_by_lower_bound
from riskloom.operators.summaries import create_small_dataframe
from riskloom.sources.schemas import IP_RANGES


@pytest.fixture(scope="module")
def ranges() -> list[tuple]:
    """Return wide and narrow IP ranges at or near block boundaries; a third share a lower bound."""
    rng = random.Random(8)

    def random_boundary() -> int:
        return (
            rng.randrange(60) * 2**26 + rng.choice([0, 2**14]) + rng.choice([-1, 0, 1])
        )

    lower_bounds = [random_boundary() for _ in range(120)] + [2**30] * 60
    widths = [0, 1, 2**14 - 1, 2**14, 2**26 - 1, 2**26, 2**27]
    return [
        (low, low + rng.choice(widths), rng.choice([*"ABCDEFG", None]))
        for low in lower_bounds
    ]


def lookup_countries(spark, ranges, lookup_fn) -> dict[int, str]:
    boundary_ips = {
        bound + offset
        for ip_range in ranges
        for bound in ip_range[:2]
        for offset in (-1, 0, 1)
    }
    addresses = [(ip, ip) for ip in boundary_ips if ip >= 0]
    addresses_df = create_small_dataframe(
        spark, addresses, "txn_id bigint, ip_address_int bigint"
    )
    results = lookup_fn(
        addresses_df, create_small_dataframe(spark, ranges, IP_RANGES.toDDL())
    ).collect()
    assert len(results) == len(addresses)
    return {row.ip_address_int: row.country for row in results}


def test_lookup_selects_innermost_matching_range(spark, ranges):
    def expected_country(address: int) -> str:
        matches = [
            (-lo, hi, not name, name) for lo, hi, name in ranges if lo <= address <= hi
        ]
        return (min(matches)[-1] if matches else None) or "Unknown"

    actual = lookup_countries(
        spark, ranges, lambda df, ranges_df: CountryLookup.of(ranges_df).locate(df)
    )
    assert actual == {address: expected_country(address) for address in actual}


def test_legacy_lookup_uses_nearest_lower_bound_strictly_below_address(spark, ranges):
    def expected_country(address: int) -> str:
        bounds = [low for low, _, _ in ranges]
        bound = max((low for low in bounds if low < address), default=min(bounds))
        return min(
            (name for low, _, name in ranges if low == bound and name),
            default="Unknown",
        )

    actual = lookup_countries(spark, ranges, locate_by_lower_bound)
    assert actual == {address: expected_country(address) for address in actual}
