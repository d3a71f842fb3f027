"""Test substring deduplication against a reference that indexes every window in a dictionary."""

import math
import random

import pytest

from riskloom.llm import substrings
from riskloom.llm.substrings import SubstringDedupConfig, remove_duplicate_substrings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    make_random_words,
    split,
)


def deduplicate_substrings_reference(rows, window: int) -> list[tuple]:
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, order, words in sorted(docs, key=lambda doc: doc[1]):
        for i in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[i : i + window]), order)

    def deduplicate_document(doc_id, order, words) -> tuple:
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            i for i in starts if first_seen[tuple(words[i : i + window])] < order
        ]
        removed = {i + n for i in duplicate_starts for n in range(window)}
        return (
            doc_id,
            [word for i, word in enumerate(words) if i not in removed],
            len(removed),
        )

    return [deduplicate_document(*doc) for doc in docs]


def assert_matches_reference(spark, rows, config: SubstringDedupConfig) -> None:
    result = remove_duplicate_substrings(documents(spark, rows), config).collect()
    actual = [(row.doc_id, split(row.text), row.n_removed) for row in result]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        deduplicate_substrings_reference(rows, config.window)
    )
    assert all(row.n_words == len(split(row.text)) + row.n_removed for row in result)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    passage = make_random_words(rng, 70)
    original = make_random_words(rng, 200)
    texts = [
        make_random_words(rng, rng.randrange(60)) + passage + make_random_words(rng, n)
        for n in range(25)
    ]
    texts += [
        [rng.choice([word] * 60 + ["edit"]) for word in original] for _ in range(25)
    ]
    texts += [
        passage[:49],
        passage[:50],
        passage[20:],
        ["la"] * 130,
        ["la"] * 50,
        ["a", "b"] * 60,
    ]
    texts += [["b", "a"] * 26, (repeated := make_random_words(rng, 55)) + repeated]
    rng.shuffle(texts)
    rows = [
        (n - 9, "".join(w + rng.choice(" \n\t") for w in text))
        for n, text in enumerate(texts)
    ]
    tied_text = " ".join(make_random_words(rng, 60))
    null_id_text = " ".join(make_random_words(rng, 60))
    rows += [
        (100, tied_text),
        (100, tied_text),
        (100, f"{tied_text} more"),
        (None, tied_text),
    ] + [rows[3]] * 6
    return rows + [
        (None, null_id_text),
        (None, f"also {null_id_text}"),
        *enumerate(EDGE_CASE_TEXTS, start=200),
    ]


@pytest.mark.parametrize("group_bundles", [4_096, 3])
def test_frequent_passages_near_duplicates_and_edge_cases(spark, group_bundles):
    assert_matches_reference(
        spark, make_edge_case_rows(), SubstringDedupConfig(group_bundles=group_bundles)
    )


@pytest.mark.parametrize("window", [1, 9])
def test_small_vocabulary_with_shuffle_joins(spark, cramped, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(40)]
    assert_matches_reference(spark, rows, SubstringDedupConfig(window, group_bundles=5))


def test_subtree_size_is_bounded_under_skew(spark, monkeypatch):
    original_search = substrings.search_subtree
    rng = random.Random(3)

    def search_with_row_limit(group, *args):
        if group.num_rows > 400:
            raise MemoryError
        return original_search(group, *args)

    monkeypatch.setattr(substrings, "search_subtree", search_with_row_limit)
    passage = make_random_words(rng, 80)
    rows = [
        (n, " ".join(make_random_words(rng, 9) + passage + make_random_words(rng, 9)))
        for n in range(2_000)
    ]
    assert_matches_reference(
        spark, rows + [rows[0]] * 1_000, SubstringDedupConfig(group_bundles=50)
    )


def test_long_text_preserves_whitespace_around_maximal_repeat(spark):
    long_text = " ".join(make_random_words(random.Random(2), 250_000))
    rows = [(1, f"  {long_text}\n"), (2, f"first\n\n{long_text} last\tword\n")]
    assert sorted(remove_duplicate_substrings(documents(spark, rows)).collect()) == [
        (1, rows[0][1], 250_000, 0, []),
        (2, "first\n\nlast\tword\n", 250_003, 250_000, [(1, 250_001)]),
    ]


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
