"""Quality rules that filter out short or repetitive texts.

A word-level suffix array is built for each text, and its longest common prefix (LCP) intervals
identify the repeats. Merging the spans of the maximal repeats measures repetition at all lengths at
once. No shuffle is needed, and memory usage scales with the longest single text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from riskloom.llm.arrays import (
    to_list_array,
    merge_spans,
    counts_to_offsets,
    offsets_to_parent_indices,
    mark_run_starts,
    to_struct_array,
    make_text_udf,
)
from riskloom.llm.corpus import text_or_empty
from riskloom.llm.suffixes import SuffixTree
from riskloom.llm.words import Words

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3
_SIGNALS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, n_covered_words bigint, longest_repeat bigint,
    repeat_spans array<struct<start: bigint, stop: bigint>>"""


@dataclass(frozen=True)
class QualityRules:
    """Inclusive thresholds that a text must satisfy.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated word trigrams. In addition, repeats of ``min_repeat_words`` or more may cover at
    most ``max_covered_percent`` of the words, and no repeat may exceed ``max_repeat_words``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat_words: int = 10
    max_covered_percent: int = 40
    max_repeat_words: int = 200

    def __post_init__(self):
        if self.min_repeat_words < 1:
            raise ValueError("A repeat has at least one word.")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality signals for each row's full ``text`` and check them against the rules.

    In addition to ``doc_id``, the result contains:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words in repeated trigrams, including the first occurrence;
    - ``repeat_spans`` and ``n_covered_words``: the merged word spans of repeats of at least
      ``rules.min_repeat_words`` words, and their total length;
    - ``longest_repeat``: length in words of the longest repeat, whose occurrences may overlap;
    - ``base_failed`` and the overall pass flag ``kept``.

    Null or blank text scores zero on every signal and so fails as too short. Rows are evaluated
    independently, so null ids, duplicate ids and duplicate rows are preserved. Other columns are
    ignored, and empty input produces an empty result.
    """
    with_signals = docs.select("doc_id", _quality_signals(rules))
    return with_signals.select(
        "doc_id",
        "signals.*",
        _fails_base_rules(rules).alias("base_failed"),
        _passes_all_rules(rules).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep rows that pass ``evaluate_quality``, preserving all input columns regardless of name."""
    with_signals = docs.select(struct("*").alias("doc"), _quality_signals(rules))
    return with_signals.filter(_passes_all_rules(rules)).select("doc.*")


def _quality_signals(rules: QualityRules) -> Column:
    kernel = partial(_compute_signals, min_repeat_words=rules.min_repeat_words)
    return make_text_udf(kernel, _SIGNALS_SCHEMA)(text_or_empty()).alias("signals")


def _fails_base_rules(rules: QualityRules) -> Column:
    signals = col("signals")
    is_repetitive = (
        100 * signals.n_repeat_words > rules.max_repeat_percent * signals.n_words
    )
    return (signals.n_words < rules.min_words) | is_repetitive


def _passes_all_rules(rules: QualityRules) -> Column:
    signals = col("signals")
    within_coverage_limit = (
        100 * signals.n_covered_words <= rules.max_covered_percent * signals.n_words
    )
    within_repeat_limit = signals.longest_repeat <= rules.max_repeat_words
    return ~_fails_base_rules(rules) & within_coverage_limit & within_repeat_limit


def _compute_signals(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    words = Words.of(texts)
    tree = SuffixTree.of(words, across_texts=False)
    repeat_lengths = tree.repeat_lengths()
    _, n_repeat_words = _compute_repeat_coverage(
        repeat_lengths, tree.text_starts, _WINDOW_WORDS
    )
    spans, n_covered_words = _compute_repeat_coverage(
        repeat_lengths, tree.text_starts, min_repeat_words
    )
    is_code_point_start = (words.data & 0xC0) != 0x80
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    return to_struct_array(
        n_words=words.counts,
        word_chars=words.count_bytes(words.in_word & is_code_point_start),
        n_symbols=words.count_bytes(is_symbol.take(words.data)),
        n_dup_lines=_count_duplicate_lines(words),
        n_repeat_words=n_repeat_words,
        n_covered_words=n_covered_words,
        longest_repeat=np.maximum.reduceat(repeat_lengths, tree.text_starts[:-1]),
        repeat_spans=spans,
    )


def _compute_repeat_coverage(
    repeat_lengths: np.ndarray, text_starts: np.ndarray, min_length: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Merge maximal repeats of ``min_length`` or more; return spans and covered words per text."""
    extends_left = np.roll(repeat_lengths, 1) > repeat_lengths
    maximal_starts = np.flatnonzero((repeat_lengths >= min_length) & ~extends_left)
    starts, stops = merge_spans(
        maximal_starts, maximal_starts + repeat_lengths[maximal_starts]
    )
    offsets = starts.searchsorted(text_starts)
    text_offsets = text_starts[offsets_to_parent_indices(offsets)]
    spans = to_list_array(
        to_struct_array(start=starts - text_offsets, stop=stops - text_offsets), offsets
    )
    return spans, np.diff(counts_to_offsets(stops - starts)[offsets])


def _count_duplicate_lines(words: Words) -> np.ndarray:
    text_indices, line_codes = words.lines()
    line_keys = np.sort(text_indices << 32 | line_codes)
    return np.bincount(
        line_keys[~mark_run_starts(line_keys)] >> 32, minlength=len(words.counts)
    )
