"""Check suffix arrays and repetition rules against brute-force n-gram counting."""

import os
import random
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs
from riskloom.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from riskloom.llm.suffixes import SuffixTree
from riskloom.llm.words import Words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    make_random_words,
    split,
)


def find_repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(n)
    }


def assert_quality_metrics(row, text: str | None) -> None:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
    assert row.n_symbols == sum(char in "#*$%&|<>" for char in text or "")
    assert row.n_dup_lines == len(lines) - len(set(lines))
    assert row.n_repeat_words == len(find_repeated_ngram_positions(words, 3))
    assert row.n_covered_words == len(
        find_repeated_ngram_positions(words, QualityRules().min_repeat_words)
    )
    assert not find_repeated_ngram_positions(words, row.longest_repeat + 1)
    assert row.longest_repeat == 0 or find_repeated_ngram_positions(
        words, row.longest_repeat
    )
    assert row.base_failed == (len(words) < 50 or 2 * row.n_repeat_words > len(words))
    assert not (row.base_failed and row.kept)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=40).map(list), min_size=1, max_size=4),
    st.booleans(),
)
def test_repeat_lengths_match_brute_force(texts, across_texts):
    tree = SuffixTree.of(
        Words.of(pa.array(map(" ".join, texts), pa.string())), across_texts
    )
    suffixes = [
        (n, start, text[start:])
        for n, text in enumerate(texts)
        for start in range(len(text) + 1)
    ]

    def get_max_repeat_length(suffix) -> int:
        others = [
            s for s in suffixes if s != suffix and (across_texts or s[0] == suffix[0])
        ]
        return max(
            (len(os.path.commonprefix([suffix[2], other[2]])) for other in others),
            default=0,
        )

    assert tree.repeat_lengths().tolist() == list(map(get_max_repeat_length, suffixes))


def test_sample_document_metrics_cover_full_text(spark, small):
    docs_df = spark.read.parquet(f"{small}/documents.parquet")
    texts = dict(docs_df.select("doc_id", "text").collect())
    results = jobs.check_quality(spark, small).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        assert_quality_metrics(row, texts[row.doc_id])


def test_keeps_high_quality_documents_that_pass_base_rules(spark, medium):
    high_quality_df = spark.read.parquet(f"{medium}/labels.parquet").filter(
        "quality = 1"
    )
    result_df = (
        jobs.check_quality(spark, medium)
        .join(high_quality_df, "doc_id")
        .filter("NOT base_failed")
    )
    assert result_df.selectExpr("avg(int(kept))").first()[0] > 0.99


def test_metrics_for_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b\n\n \n \na b\na b \n#*$%&|<> a b", "x " * 70]
    for row in evaluate_quality(documents(spark, enumerate(texts))).collect():
        assert_quality_metrics(row, texts[row.doc_id])


def test_repetition_limits_are_inclusive(spark):
    rng = random.Random(1)

    def make_text_with_repeat(repeat_length: int, n_filler_words: int) -> str:
        passage = make_random_words(rng, repeat_length)
        return " ".join(passage + make_random_words(rng, n_filler_words) + passage)

    texts = [
        make_text_with_repeat(20, 60),
        make_text_with_repeat(20, 59),
        make_text_with_repeat(200, 900),
        make_text_with_repeat(201, 900),
    ]
    results = sorted(evaluate_quality(documents(spark, enumerate(texts))).collect())
    assert [(row.base_failed, row.kept) for row in results] == [
        (False, True),
        (False, False),
    ] * 2
    assert results[0].repeat_spans == [(0, 20), (80, 100)]


def test_very_long_texts(spark):
    words = make_random_words(random.Random(2), 300_000)
    texts = [" ".join(words + words[:12]), "la " * 400_000]
    varied_row, repetitive_row = sorted(
        evaluate_quality(documents(spark, enumerate(texts))).collect()
    )
    assert varied_row.kept and varied_row.repeat_spans == [(0, 12), (300_000, 300_012)]
    assert (
        repetitive_row.kept,
        repetitive_row.longest_repeat,
        repetitive_row.n_covered_words,
    ) == (False, 399_999, 400_000)


def test_filtering_keeps_null_ids_duplicate_rows_and_all_columns(spark):
    valid_text = " ".join(make_random_words(random.Random(3), 50))
    docs_df = documents(
        spark,
        [(None, valid_text), (1, valid_text), (1, valid_text), (1, "short"), (2, None)],
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(row[:2] for row in filtered_df.collect()) == [
        (1, valid_text),
        (1, valid_text),
        (None, valid_text),
    ]


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
