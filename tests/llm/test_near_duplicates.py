"""Sketches, and groups of near duplicates against comparing all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import verification
from riskloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from riskloom.llm.sketching import SimilarityConfig, compute_sketches, summarise
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    make_random_words,
    split,
)


def cluster_by_brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split(text)]
        starts = range(max(len(words) - shingle_size + 1, 1))
        return {tuple(words[start : start + shingle_size]) for start in starts} - {()}

    shingle_sets, labels = list(map(get_shingles, texts)), list(range(len(texts)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 100 * len(left & right) >= 80 * len(left | right):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def sketches(*sets, bins: int = 200, seed: int = 0) -> np.ndarray:
    return compute_sketches(pa.array(map(list, sets), pa.list_(pa.int64())), bins, seed)


def test_single_element_fills_every_bin():
    sketch_a, sketch_b, _ = sketches([1], [2], [])
    assert (sketch_a != sketch_b).all()


def test_union_sketch_is_elementwise_minimum_regardless_of_batch():
    subset_sketches = sketches(range(5), range(3, 4_000))
    assert (subset_sketches.min(axis=0) == sketches(range(4_000))[0]).all()


@pytest.mark.parametrize("size", [9, 180, 9_000])
def test_jaccard_estimate_is_unbiased_and_no_noisier_than_independent_hashes(size):
    sets = range(size), range(size // 9, size + size // 9)
    estimates = [np.equal(*sketches(*sets, seed=seed)).mean() for seed in range(100)]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 1.2 * (0.8 * 0.2 / 200) ** 0.5


def test_pairs_at_threshold_share_an_lsh_band():
    rng = random.Random(1)
    texts = [
        " ".join(part)
        for _ in range(2_000)
        for words in [make_random_words(rng, 54)]
        for part in (words, words[:44])
    ]
    bands = np.array(
        summarise(pa.array(texts), SimilarityConfig()).field("bands").to_pylist()
    )
    assert (bands[0::2] == bands[1::2]).any(axis=1).all()


@pytest.mark.parametrize("small_blocks", [False, True])
def test_clusters_match_brute_force(spark, request, monkeypatch, small_blocks):
    if small_blocks:
        request.getfixturevalue("cramped")
        monkeypatch.setattr(verification, "BLOCK_WEIGHT", 12_000)
    rng = random.Random(2)
    original = make_random_words(rng, 120)
    chain = make_random_words(rng, 400)
    boilerplate = make_random_words(rng, 60)
    borderline = make_random_words(rng, 54)

    def make_variant(n_edits: int) -> list[str]:
        edit_positions = rng.choices(range(0, 120, 10), k=n_edits)
        return [
            "edit" if i in edit_positions else word for i, word in enumerate(original)
        ]

    texts = [make_variant(rng.randrange(9)) for _ in range(150)] + [original] * 60
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        boilerplate + make_random_words(rng, rng.randrange(5, 30)) for _ in range(40)
    ]
    texts += [
        borderline,
        borderline[:44],
        borderline[11:],
        ["Two", "words"],
        ["two\nWORDS"],
        ["É"],
        ["é"],
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    result_df = group_near_duplicates(documents(spark, enumerate(texts)))
    assert sorted(result_df.collect()) == cluster_by_brute_force(texts, 5)


def test_very_long_texts_null_ids_and_duplicate_rows(spark):
    rng = random.Random(3)
    long_text, short_text, null_id_text = (
        " ".join(make_random_words(rng, n_words)) for n_words in (200_000, 30, 30)
    )
    rows = [
        (None, long_text),
        (5, f"{long_text} end"),
        (3, short_text),
        (3, short_text),
        (4, short_text),
        (6, None),
    ]
    docs_df = documents(spark, [*rows, (None, null_id_text), (None, null_id_text)])
    assert to_sorted_tuples(
        group_near_duplicates(docs_df).collect()
    ) == to_sorted_tuples(
        [
            (None, 199_996, 5, False),
            (5, 199_997, 5, True),
            (4, 26, 3, False),
            (6, 0, 6, True),
        ]
        + [(3, 26, 3, True), (None, 26, None, True)] * 2
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id").collect()) == [
        (3,),
        (5,),
        (6,),
        (None,),
    ]


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
