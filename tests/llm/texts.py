"""Helpers for synthetic text and DataFrames with extra columns that expose name collisions."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskloom.operators.summaries import create_small_dataframe

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = """_lane best cell count doc host id_order kept line n_tokens n_words node path place
    position probability rule segment selected signals text_hash tokens topic weight words wrapper
    odd.name""".split()

# Word-splitting edge cases. No-break space and the information separators are not delimiters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "a\xa0b \x1cc\x00d é \U0001f600 É",
    "\n\nx\n",
]


def make_random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random lowercase words with a negligible chance of repeated bigrams."""
    return ["".join(rng.choices("bdfgklprstvzaeiouö", k=7)) for _ in range(num_words)]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, rows, schema: str) -> DataFrame:
    df = create_small_dataframe(spark, rows, schema).coalesce(3)
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def documents(spark, rows) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def has_native_plan(df: DataFrame, capsys) -> bool:
    df.explain()
    return not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
