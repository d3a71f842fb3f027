"""Test detection of benchmark items and reparameterised variants. All questions are synthetic."""

import random

import pytest

from riskloom.llm import jobs
from riskloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    has_native_plan,
    make_random_words,
    table,
)

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to the market and {b} walks {y} {u}. "
    "How much farther does {a} walk than {b}?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(a="Mira", b="Tom", x=12, y=5, u="km")
QUESTION_VARIANT = QUESTION_TEMPLATE.format(a="Jo", b="Li", x=3, y=4, u="m")
LONG_ITEM_WORDS = make_random_words(random.Random(1), 40)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (1, BENCHMARK_QUESTION),
    (2, "Name the largest rocky planet."),
    (3, "What is 12 + 7?"),
]
BENCHMARK_ITEMS += [
    (None, " ".join(LONG_ITEM_WORDS)),
    (4, "Why not?"),
    (5, None),
    (6, ""),
]
BENCHMARK_ITEMS += [(7, " ".join("314159265358979"))]
FILLER = " ".join(make_random_words(random.Random(2), 30))

# Each case pairs a text with the expected (item_id, reparameterised), or None if uncontaminated.
CASES = {
    "verbatim": (f"{FILLER} {BENCHMARK_QUESTION} {FILLER}", (1, False)),
    "lower case": (BENCHMARK_QUESTION.lower().replace(" ", " \n "), (1, False)),
    "upper case": (BENCHMARK_QUESTION.upper().replace(".", ""), (1, False)),
    "other values": (
        QUESTION_TEMPLATE.format(a="Jo", b="Élise", x="1,250.5", y="nine", u="miles"),
        (1, True),
    ),
    "two variants": (
        " ".join(
            QUESTION_TEMPLATE.format(a=name, b="Li", x=3, y=3, u="m")
            for name in ("Jo", "Bo")
        ),
        (1, True),
    ),
    "one name for two people": (
        QUESTION_TEMPLATE.format(a="Jo", b="Jo", x=1, y=2, u="m"),
        None,
    ),
    "two names for one person": (QUESTION_VARIANT.replace("Jo", "Bo", 1), None),
    "two units for one": (QUESTION_VARIANT.replace("3 m", "3 hours"), None),
    "quoted after another name": (
        BENCHMARK_QUESTION.replace("Mira", "Jo", 1),
        (1, False),
    ),
    "quoted after another unit": (
        BENCHMARK_QUESTION.replace("km", "hours", 1),
        (1, False),
    ),
    "title case": (BENCHMARK_QUESTION.title(), (1, False)),
    "other figures in lower case": (
        BENCHMARK_QUESTION.lower().replace("12", "8").replace("5", "2"),
        (1, True),
    ),
    "13 words that open a sentence": (
        " ".join(LONG_ITEM_WORDS[9:22]).capitalize(),
        (None, False),
    ),
    "other question": (
        "Mira rides 12 km to the lake and Tom swims 5 km. Who is home first?",
        None,
    ),
    "short item": (f"{FILLER} name the largest rocky planet {FILLER}", (2, False)),
    "bare sum": ("So what is 12 + 7?", (3, False)),
    "another bare sum": ("So what is 1 + 8?", None),
    "too short to tell": ("Why not?", None),
    "the item's figures": (" ".join("314159265358979"), (7, False)),
    "other figures": (" ".join("271828182845904"), None),
    "13 words of an item": (
        f"{FILLER} {' '.join(LONG_ITEM_WORDS[9:22])}",
        (None, False),
    ),
    "12 words of an item": (f"{FILLER} {' '.join(LONG_ITEM_WORDS[9:21])}", None),
    "broken up": (
        " oh ".join(
            " ".join(LONG_ITEM_WORDS[start : start + 10]) for start in (0, 10, 20, 30)
        ),
        (None, False),
    ),
    "very long": (
        f"{' '.join(make_random_words(random.Random(3), 200_000))} {BENCHMARK_QUESTION}",
        (1, False),
    ),
} | {f"odd {i}": (text, None) for i, text in enumerate(EDGE_CASE_TEXTS)}


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id bigint, text string")


@pytest.fixture(scope="module")
def findings(spark):
    docs_df = documents(spark, enumerate(text for text, _ in CASES.values()))
    results = sorted(find_contamination(docs_df, make_benchmark_df(spark)).collect())
    return dict(zip(CASES, results, strict=True))


@pytest.mark.parametrize("case", CASES)
def test_contamination_detection(findings, case):
    row, (_, expected) = findings[case], CASES[case]
    assert (
        (row.item_id, row.reparameterised) if row.contaminated else None
    ) == expected
    assert row.n_items == row.contaminated


def test_flags_exactly_the_contaminated_sample_documents(spark, medium, capsys):
    items = [
        row.text for row in spark.read.parquet(f"{medium}/benchmark.parquet").collect()
    ]
    docs = spark.read.parquet(f"{medium}/documents.parquet").collect()
    result_df = jobs.find_benchmark_leaks(spark, medium)
    expected = {doc.doc_id: any(item in doc.text for item in items) for doc in docs}
    assert dict(result_df.select("doc_id", "contaminated").collect()) == expected
    assert any(expected.values()) and has_native_plan(result_df, capsys)


def test_detects_items_in_scripts_without_spaces(spark):
    questions = [
        "小明有12个苹果，送给朋友一些以后还剩几个？",
        "太阳系中最大的岩石行星是哪一颗？",
        "スーパーでいちばん安いくだものは何ですか？",
        "ดาวเคราะห์หินดวงใดใหญ่ที่สุด",
        "Python里怎样把列表倒过来？",
    ]
    short_items = ["你好", "ที่นี่", "Почему нет?", "안녕하세요 여러분"]
    cases = [(text, (item_id, False)) for item_id, text in enumerate(questions)]
    cases += [
        (f"请问{text.rstrip('？')}ครับ", (item_id, False))
        for item_id, text in enumerate(questions)
    ]
    cases += [(questions[0].replace("12", "30"), (0, True))]
    cases += [
        (text, (None, None))
        for text in [*short_items, "太阳系中有很多行星。", "ดาวเคราะห์สวย"]
    ]
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, list(enumerate(questions + short_items)))
    )
    actual = [(row.item_id, row.reparameterised) for row in sorted(result_df.collect())]
    assert actual == [expected for _, expected in cases]


def test_filters_rows_independently_with_duplicate_and_null_ids(spark):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_QUESTION),
            (1, FILLER),
            (1, FILLER),
            (None, BENCHMARK_QUESTION),
            (None, None),
        ],
    )
    filtered_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(row[:2] for row in filtered_df.collect()) == [
        (1, FILLER)
    ] * 2 + [(None, None)]


def test_skewed_item_with_benchmark_too_large_to_broadcast(spark, cramped):
    texts = [BENCHMARK_QUESTION, QUESTION_VARIANT, FILLER] * 40
    result_df = find_contamination(
        documents(spark, enumerate(texts)), make_benchmark_df(spark)
    )
    assert [row.reparameterised for row in sorted(result_df.collect())] == [
        False,
        True,
        None,
    ] * 40


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_QUESTION)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
