"""Test template-based detection of boilerplate lines. All names and notices are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from riskloom.llm import jobs
from riskloom.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    find_template_lines,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    make_random_words,
    split,
)

NAMES = "Ada Ben Cleo Dov Eve Finn".split()


def remove_template_lines_reference(rows, config: TemplateTreeConfig) -> list[tuple]:
    def parse_line(line: str) -> tuple[tuple, list[str]]:
        tokens = split(line)
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        has_enough_literals = 3 * masked.count("<*>") <= 2 * len(tokens)
        return (len(tokens), *masked[: config.depth]), (
            masked if has_enough_literals else tokens
        )

    def infer_template(line: str) -> tuple:
        leaf, tokens = parse_line(line)
        counts = [support_counts[leaf, field] for field in enumerate(tokens)]
        ranked = sorted(counts, reverse=True)
        min_support = (
            ranked[math.ceil(len(ranked) * Fraction(str(config.similarity))) - 1]
            if ranked
            else 0
        )
        return tuple(
            token if count >= min_support else "<*>"
            for token, count in zip(tokens, counts)
        )

    lines = [
        (doc_id, line)
        for doc_id, text in rows
        for line in (text or "").split("\n")
        if split(line)
    ]
    parsed = [parse_line(line) for _, line in lines]
    support_counts = Counter(
        (leaf, field) for leaf, tokens in parsed for field in enumerate(tokens)
    )
    doc_ids_by_template = defaultdict(set)
    for doc_id, line in lines:
        doc_ids_by_template[infer_template(line)].add(doc_id)

    def should_keep(line: str) -> bool:
        return len(doc_ids_by_template[infer_template(line)]) < config.min_documents

    return [
        (doc_id, "\n".join(filter(should_keep, (text or "").split("\n"))))
        for doc_id, text in rows
    ]


def test_generalises_variable_fields_and_preserves_prose(spark):
    rng = random.Random(1)
    bodies = [
        f"It is {' '.join(make_random_words(rng, 4))}\n\n{n} 1{n} 2{n} 3{n}"
        for n in range(len(NAMES))
    ]
    texts = [
        f"Posted by {name} on 2031-01-0{n} in  news\n{bodies[n]}\nWrite to {name}@mail.invalid"
        for n, name in enumerate(NAMES)
    ]
    docs_df = documents(spark, enumerate(texts))
    template_counts = (
        find_template_lines(docs_df)
        .select("template", "n_documents")
        .distinct()
        .collect()
    )
    assert dict(template_counts) == {
        "Posted by <*> on <*> in news": 6,
        "Write to <*>": 6,
    }
    assert sorted(drop_template_lines(docs_df).collect()) == [
        (n, text, 5, 2, [0, 4]) for n, text in enumerate(bodies)
    ]


def test_generalises_short_bylines_and_preserves_dissimilar_lines(spark):
    bodies = [
        f"It was {name} {name}son\nDear {name}\n{n} 1{n} 0"
        for n, name in enumerate(NAMES)
    ]
    texts = [
        f"Posted by {name}\n{text}\nPosted by {name} {name}son in news"
        for name, text in zip(NAMES, bodies)
    ]
    docs_df = documents(spark, enumerate(texts))
    template_counts = (
        find_template_lines(docs_df)
        .select("template", "n_documents")
        .distinct()
        .collect()
    )
    assert dict(template_counts) == {"Posted by <*>": 6, "Posted by <*> <*> in news": 6}
    assert [
        row.text for row in sorted(drop_template_lines(docs_df).collect())
    ] == bodies


@pytest.mark.parametrize("shuffled", [False, True])
def test_skewed_leaf_and_edge_case_rows_match_reference(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("cramped")
    rng = random.Random(2)
    config = TemplateTreeConfig(min_documents=3)

    def make_line() -> str:
        choices = ["red", "red", "blue", "7", *make_random_words(rng, 2)]
        return " ".join(
            ["see", "also", *rng.choices(choices, k=rng.choice([0, 1, 4, 4, 4, 5]))]
        )

    rows = [(n, "\n".join(make_line() for _ in range(3))) for n in range(60)]
    rows += [(n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2, start=100)]
    rows += [(7, "only in one document")] * 4 + [
        (None, f"without any id\n{n}") for n in range(4)
    ]
    cleaned = (
        drop_template_lines(documents(spark, rows), config)
        .select("doc_id", "text")
        .collect()
    )
    assert to_sorted_tuples(cleaned) == to_sorted_tuples(
        remove_template_lines_reference(rows, config)
    )
    assert cleaned.count((7, "only in one document")) == 4


def test_sample_documents_match_reference(spark, small):
    rows = (
        spark.read.parquet(f"{small}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    cleaned = jobs.strip_boilerplate(spark, small).collect()
    assert sorted(row[:2] for row in cleaned) == sorted(
        remove_template_lines_reference(rows, TemplateTreeConfig())
    )
    assert (
        0
        < sum(row.n_dropped for row in cleaned)
        < 0.2 * sum(row.n_lines for row in cleaned)
    )


def test_very_long_lines_and_large_line_counts(spark):
    words = make_random_words(random.Random(3), 60_000)
    texts = [" ".join(words), " ".join([*words[:-1], "other"])]
    texts += ["\nsee you\n".join(words), "see you"]
    cleaned_df = drop_template_lines(
        documents(spark, enumerate(texts)), TemplateTreeConfig(min_documents=2)
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        "",
        "",
        "\n".join(words),
        "",
    ]


def test_empty_input(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []
