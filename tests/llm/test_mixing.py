"""Test that raking meets the target margins and sampling follows the computed probabilities."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.llm import jobs, recipes
from riskloom.llm.mixing import (
    Margin,
    RakingConfig,
    sample_documents,
    compute_sampling_probabilities,
)
from tests.comparing import collect_as_pandas
from tests.llm.texts import EDGE_CASE_TEXTS, has_native_plan, table

SCHEMA = "doc_id bigint, text string, source string, lang string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus that is half web rows, with language and subject correlated with source."""
    return spark.range(30_000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 2 = 0 THEN 'web' WHEN id % 3 = 0 THEN 'books' END AS source",
        "if(id % 10 < 7, 'en', 'de') AS lang",
        "if(id % 9 < 2 OR id % 7 = 0, 'law', 'other') AS subject",
        "10 + id % 11 AS size",
    )


def expected_tokens(weighted_pdf, *group_cols: str):
    return (
        (weighted_pdf.n_tokens * weighted_pdf.probability)
        .groupby([weighted_pdf[name] for name in group_cols])
        .sum()
    )


def test_weights_match_iterative_proportional_fitting(corpus):
    margins = {
        "source": Margin("source", {"books": 1, "web": 2, None: 2}),
        "lang": Margin("lang", exponent=0),
        "topic": Margin("subject", {"law": 0.4, "other": 0.6}),
    }
    config = RakingConfig(fraction=0.25, tolerance=1e-5)
    weighted_pdf = collect_as_pandas(
        compute_sampling_probabilities(corpus, margins, col("size"), config)
    ).fillna("none")
    cells = (
        weighted_pdf.groupby(list(margins))
        .n_tokens.sum()
        .to_numpy(float)
        .reshape(3, 2, 2)
    )
    budget = 0.25 * cells.sum()
    for _ in range(100):
        for axis, shares in enumerate([[0.2, 0.4, 0.4], [0.5, 0.5], [0.4, 0.6]]):
            other_axes = tuple({0, 1, 2} - {axis})
            cells *= np.expand_dims(
                budget * np.array(shares) / cells.sum(other_axes), other_axes
            )
    np.testing.assert_allclose(
        expected_tokens(weighted_pdf, *margins), cells.ravel(), rtol=1e-4
    )
    sampled_tokens = (
        weighted_pdf[weighted_pdf.selected].groupby("source").n_tokens.sum()
    )
    np.testing.assert_allclose(sampled_tokens / budget, [0.2, 0.4, 0.4], atol=0.015)


def test_rare_category_is_fully_sampled_regardless_of_partitioning(corpus, request):
    margins = {
        "lang": Margin("lang", {"en": 1}),
        "source": Margin("source", exponent=0),
    }
    weighted_pdf = collect_as_pandas(
        compute_sampling_probabilities(corpus, margins, col("size")), "doc_id"
    ).fillna("none")
    english_pdf = weighted_pdf[weighted_pdf.lang == "en"]
    assert not weighted_pdf[weighted_pdf.lang == "de"].selected.any()
    assert english_pdf[english_pdf.source == "books"].selected.all()
    _, null_source_tokens, web_tokens = totals = expected_tokens(weighted_pdf, "source")
    assert null_source_tokens == pytest.approx(web_tokens, rel=0.01)
    assert totals.sum() == pytest.approx(0.6 * english_pdf.n_tokens.sum(), rel=0.002)

    request.getfixturevalue("cramped")
    resampled_df = sample_documents(corpus.repartition(5), margins, col("size"))
    assert sorted(collect_as_pandas(resampled_df).doc_id) == list(
        weighted_pdf.index[weighted_pdf.selected]
    )


def test_last_margin_takes_precedence_on_conflict(corpus, caplog):
    margins = {
        "a": Margin("lang", {"en": 3, "de": 1}),
        "b": Margin("lang", {"en": 1, "de": 1}),
    }
    weighted_pdf = collect_as_pandas(
        compute_sampling_probabilities(
            corpus, margins, col("size"), RakingConfig(fraction=0.2)
        )
    )
    german_tokens, english_tokens = expected_tokens(weighted_pdf, "b")
    assert (
        german_tokens == pytest.approx(english_tokens)
        and "missed by 25.00 %" in caplog.text
    )


def test_standard_mix_rebalances_sample_documents(spark, medium, capsys):
    result_df = jobs.mix_sources(spark, medium)
    weighted_pdf = collect_as_pandas(result_df)
    for name, margin in recipes.standard_margins().items():
        target_weights = weighted_pdf.groupby(name).n_tokens.sum() ** margin.exponent
        shares = expected_tokens(weighted_pdf, name) / (
            0.6 * weighted_pdf.n_tokens.sum()
        )
        np.testing.assert_allclose(
            shares, target_weights / target_weights.sum(), atol=0.002
        )
    assert has_native_plan(result_df, capsys)


def test_assigns_topics_by_keyword(spark):
    texts = ["The COURT read the license.", "tax law", "bank tax law", "lawn", None]
    docs_df = table(
        spark, [(n, text, "a", "en") for n, text in enumerate(texts)], SCHEMA
    )
    topics = [
        row[1]
        for row in sorted(docs_df.select("doc_id", recipes.keyword_topic()).collect())
    ]
    assert topics == ["law", "finance", "finance", "general", "general"]


def test_full_budget_keeps_all_rows_with_tokens(spark):
    rows = [(None, "no id", None, None), (1, "word " * 300_000, "a", "en")] * 2
    docs_df = table(
        spark, rows + [(2, text, "a", None) for text in EDGE_CASE_TEXTS[:3]], SCHEMA
    )
    sampled_df = sample_documents(
        docs_df, recipes.standard_margins(), recipes.term_count(), RakingConfig(1)
    )
    assert sampled_df.columns == docs_df.columns
    assert sorted((row[:4] for row in sampled_df.collect()), key=repr) == sorted(
        rows, key=repr
    )


def test_empty_input(spark):
    docs_df = table(spark, [], SCHEMA)
    assert (
        compute_sampling_probabilities(
            docs_df, recipes.standard_margins(), recipes.term_count()
        ).collect()
        == []
    )
