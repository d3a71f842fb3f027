"""Cross-document substring deduplication using prefix-partitioned suffix trees.

A suffix tree of the whole corpus does not fit in memory, so suffixes are partitioned by
variable-length prefixes into groups that do, as in ERA (Mansour, Allam, Skiadopoulos and Kalnis,
2011). Shuffling each suffix with its own words would multiply the data by the window size, so
adjacent suffixes are bundled:

1. Each suffix is assigned a lead (a minimizer): of the next few suffixes, the one with the lowest
   prefix hash. That prefix lies inside the suffix's window, so equal windows get equal prefixes.
   Suffixes with the same lead form a bundle, which stores their words once.
2. Prefixes are counted. Those found in only one document cannot yield a duplicate and are dropped.
3. Each group's subtree is built from the actual words. The leaves under an internal node at least
   a window deep are occurrences of a duplicate; those outside its earliest document are marked.
4. Oversized groups are salted into sub-partitions (``lanes``). Suffixes that no sub-partition marks
   move on to narrower bundles with longer prefixes: 15, 45 and finally 50 words for a window of 50.

Prefix hashes are only used for partitioning; equality is always checked on the words.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.arrays import make_text_udf
from riskloom.llm.bundles import (
    BUNDLE_SCHEMA,
    cut_marked_bundles,
    lead_prefixes,
    search_subtree,
)
from riskloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    limit_arrow_batch_size,
    salted_join,
    join_on_row_key,
)
from riskloom.scratch import materialize

_MAX_WIDTH_RATIO = 0.72
_NARROWING_FACTOR = 6


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication.

    ``window`` is the minimum length, in words, of a duplicate to remove. ``group_bundles`` is the
    number of bundles per group that fit in memory; it does not affect the result.
    """

    window: int = 50
    group_bundles: int = 4_096

    def __post_init__(self):
        if self.window < 1 or self.group_bundles < 1:
            raise ValueError("The window and the size of a group must be positive.")

    @property
    def widths(self) -> list[int]:
        """Maximum number of suffixes per bundle for each prefix length, shortest prefix first."""
        widths = [max(1, round(self.window * _MAX_WIDTH_RATIO))]
        while widths[-1] > 1:
            widths.append(math.ceil(widths[-1] / _NARROWING_FACTOR))
        return widths


def remove_duplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``removed_spans`` for
    each row. Windows are matched against the original input. Words keep their trailing whitespace,
    and texts without duplicates are returned unchanged.

    Null texts are treated as empty, and texts shorter than the window are left intact. Null ids
    sort last. Rows with the same id, including null, are not deduplicated against each other and
    are all returned. Other columns are ignored, and empty input yields an empty result.
    """
    with_spans = join_on_row_key(
        select_keyed_texts(docs), find_duplicate_spans(docs, config)
    ).select(
        "doc_id",
        "text",
        regexp_extract_all("text", lit(r"\S+\s*"), 0).alias("words"),
        coalesce("spans", array()).alias("spans"),
    )
    n_words = size("words").cast("bigint")
    zero = lit(0).cast("bigint")
    retained_segments = zip_with(
        array_prepend("spans.stop", zero),
        array_append("spans.start", n_words),
        lambda start, stop: array_join(F.slice("words", start + 1, stop - start), ""),
    )
    return with_spans.select(
        "doc_id",
        when(size("spans") > 0, array_join(retained_segments, ""))
        .otherwise(col("text"))
        .alias("text"),
        n_words.alias("n_words"),
        aggregate("spans", zero, lambda acc, span: acc + span.stop - span.start).alias(
            "n_removed"
        ),
        col("spans").alias("removed_spans"),
    )


def find_duplicate_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return the maximal duplicate word ``spans`` per row key, as ``[start, stop)`` ranges."""
    with limit_arrow_batch_size(docs.sparkSession):
        bundles = _extract_shared_bundles(select_keyed_texts(docs), config)
    span_dfs = []
    for next_width in config.widths[1:]:
        search_results = _materialize_with_salt(
            _search_subtrees(bundles, config, next_width)
        )
        span_dfs.append(
            search_results.filter(isnull("words")).select(
                *ROW_KEY_COLUMNS, "start", "stop"
            )
        )
        unresolved = search_results.filter(isnotnull("words"))
        if unresolved.isEmpty():
            break
        bundles = _filter_shared_prefixes(unresolved, config)
    else:
        span_dfs.append(_find_duplicate_windows(bundles))

    spans = sort_array(collect_set(struct("start", "stop"))).alias("spans")
    spans_by_row = (
        reduce(DataFrame.unionByName, span_dfs).groupBy(*ROW_KEY_COLUMNS).agg(spans)
    )
    return spans_by_row.withColumn("spans", _merge_sorted_spans(col("spans")))


def _extract_shared_bundles(
    texts: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Count the shortest prefixes, then rescan the texts to extract bundles for the shared ones."""
    bundle_kwargs = {"window": config.window, "width": config.widths[0]}
    prefixes_udf = make_text_udf(
        partial(lead_prefixes, **bundle_kwargs), "array<bigint>"
    )
    prefixes = materialize(
        texts.select(*ROW_KEY_COLUMNS, prefixes_udf("text").alias("prefixes"))
    ).select(*ROW_KEY_COLUMNS, posexplode("prefixes").alias("bundle_no", "prefix"))
    marks = collect_set(expr("shiftleft(lanes - 1, 32) | bundle_no")).alias("marks")
    marks_by_row = (
        _filter_shared_prefixes(prefixes, config).groupBy(*ROW_KEY_COLUMNS).agg(marks)
    )
    marked_texts = join_on_row_key(texts.drop("doc_id"), marks_by_row, "inner")
    extract_bundles = partial(cut_marked_bundles, **bundle_kwargs)
    return _materialize_with_salt(
        marked_texts.mapInArrow(extract_bundles, f"{BUNDLE_SCHEMA}, lanes long")
    )


def _materialize_with_salt(bundles: DataFrame) -> DataFrame:
    """Materialize with a unique salt per row, so even identical rows spread across partitions."""
    return materialize(bundles.withColumn("salt", monotonically_increasing_id()))


def _filter_shared_prefixes(
    bundles: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Keep bundles whose prefix is in multiple documents; add the sub-partition count ``lanes``."""
    prefix_stats = bundles.groupBy("prefix").agg(
        (F.min("id_order") < F.max("id_order")).alias("shared"),
        ceil(count("*") / config.group_bundles).alias("lanes"),
    )
    return salted_join(
        bundles, prefix_stats.filter("shared").drop("shared"), ["prefix"], "id_order"
    )


def _search_subtrees(
    bundles: DataFrame, config: SubstringDedupConfig, next_width: int
) -> DataFrame:
    """Hash-partition prefix groups into trees of about ``group_bundles`` and search each tree."""
    n_trees = max(1, math.ceil(bundles.count() / config.group_bundles))
    salt_bucket = pmod(xxhash64("salt"), "lanes")

    def search_group(group: pa.Table) -> pa.Table:
        return search_subtree(group, config.window, next_width)

    partitioned = bundles.withColumn(
        "tree", pmod(xxhash64("prefix", salt_bucket), lit(n_trees))
    )
    return (
        partitioned.drop("prefix", "stop", "salt")
        .groupBy("tree")
        .applyInArrow(search_group, BUNDLE_SCHEMA)
    )


def _find_duplicate_windows(bundles: DataFrame) -> DataFrame:
    """Find duplicates by aggregation, since a window-length prefix has only one node to check."""
    first_occurrences = bundles.groupBy("words").agg(
        F.min("id_order").alias("earliest")
    )
    occurrences = salted_join(bundles, first_occurrences, ["words"], "salt")
    return occurrences.filter("id_order > earliest").select(
        *ROW_KEY_COLUMNS, "start", "stop"
    )


def _merge_sorted_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch.

    The spans partition the duplicate suffixes, so comparing adjacent spans finds every gap.
    """
    opening_spans = F.filter(
        spans, lambda s, i: (i == 0) | (s.start > get(spans, i - 1).stop)
    )
    last_index = size(spans) - 1
    closing_spans = F.filter(
        spans, lambda s, i: (i == last_index) | (s.stop < get(spans, i + 1).start)
    )
    return zip_with(
        opening_spans,
        closing_spans,
        lambda a, b: struct(a.start.alias("start"), b.stop.alias("stop")),
    )
