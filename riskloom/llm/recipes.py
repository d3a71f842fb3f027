"""Default data mix for a corpus with source and language columns but no topic or token count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
)

from riskloom.llm.corpus import text_or_empty
from riskloom.llm.mixing import Margin

DEFAULT_TOPIC = "general"

# English keywords that indicate each topic.
TOPIC_KEYWORDS = {
    "computing": ("api", "database", "password", "server", "software", "token"),
    "finance": ("bank", "credit", "invoice", "loan", "payment", "tax"),
    "health": ("clinical", "disease", "doctor", "medicine", "patient", "symptoms"),
    "law": ("copyright", "court", "law", "license", "licensed", "rights"),
    "science": (
        "equation",
        "experiment",
        "hypothesis",
        "molecule",
        "physics",
        "theorem",
    ),
}


def standard_margins() -> dict[str, Margin]:
    """Return margins that downweight large sources and slightly boost rare languages and topics."""
    return {
        "source": Margin("source", exponent=0.5),
        "lang": Margin("lang", exponent=0.7),
        "topic": Margin(keyword_topic(), exponent=0.9),
    }


def term_count() -> Column:
    """Count a document's alphanumeric terms as a cheap approximation of its token count."""
    return size(_extract_terms())


def keyword_topic(keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS) -> Column:
    """Return the topic with the most distinct keyword matches in the text.

    Ties are broken alphabetically. Falls back to ``DEFAULT_TOPIC`` if no keyword matches.
    """
    all_keywords = lit(sorted({word for words in keywords.values() for word in words}))
    matched_keywords = array_intersect(_extract_terms(), all_keywords)
    scores = [
        struct(
            (-size(array_intersect(matched_keywords, lit(list(words)))))
            .cast("double")
            .alias("rank"),
            lit(topic).alias("topic"),
        )
        for topic, words in keywords.items()
    ]
    # Rank the fallback between topics with one match (-1) and topics with none (0).
    fallback = struct(lit(-0.5).alias("rank"), lit(DEFAULT_TOPIC).alias("topic"))
    return array_min(array(fallback, *scores)).topic


def _extract_terms() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{N}]+"), 0)
