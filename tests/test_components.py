"""Test connected components on chains, stars and disjoint pairs."""

import random
from itertools import pairwise

import pytest

from riskloom import limits
from riskloom.operators.components import connected_components
from riskloom.operators.summaries import create_small_dataframe
from tests.comparing import collect_as_pandas


@pytest.mark.parametrize("task_rows", [100_000, 150])
def test_finds_components_of_long_chains_stars_and_pairs(spark, monkeypatch, task_rows):
    monkeypatch.setattr(limits, "TASK_ROWS", task_rows)
    ids = random.Random(4).sample(range(-(10**12), 10**12), 1_100)
    chain = ids[:600]
    star = ids[600:1_000]
    pairs = list(zip(ids[1_000::2], ids[1_001::2]))
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
        (5, 5),
    ]
    labels = collect_as_pandas(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ),
        "node",
    )
    actual = {frozenset(nodes) for nodes in labels.groupby("component").groups.values()}
    assert actual == set(map(frozenset, [chain, star, *pairs]))
