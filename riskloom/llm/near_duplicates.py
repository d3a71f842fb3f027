"""Group near-duplicate documents using LSH banding, exact verification and connected components.

Documents with identical shingle sets share one node, so exact duplicates add no cost after the
first pass. Only documents that share a band bucket are read again to build their full sets of
64-bit shingle hashes.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from riskloom.llm.arrays import make_text_udf
from riskloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    row_key,
    limit_arrow_batch_size,
    salted_join,
    join_on_row_key,
)
from riskloom.llm.sketching import (
    SUMMARY_SCHEMA,
    SimilarityConfig,
    shingle_sets,
    summarise,
)
from riskloom.llm.verification import bucket_members, choose_hubs, find_verified_edges
from riskloom.operators.components import connected_components
from riskloom.scratch import materialize


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components of the similarity graph.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the group) and ``kept`` (whether it is the group's first document).

    A text that is null or has no words matches nothing, and one shorter than a shingle is treated
    as a single shingle. Null ids sort last, so ``component_id`` is null only if every id in the
    group is null. Different texts with the same id are ordered by hash. Duplicate rows are all
    returned, with the same result. Other columns are ignored, and empty input produces an empty
    result.
    """
    return _assign_duplicate_groups(docs, similarity).drop(*ROW_KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, preserving all input columns regardless of their names.

    Ties between rows with the same id and text are broken by the smallest JSON representation.
    """
    canonical_keys = materialize(
        _assign_duplicate_groups(docs, similarity)
        .filter("kept")
        .groupBy(*ROW_KEY_COLUMNS)
        .count()
    )
    keyed_docs = docs.select(struct("*").alias("doc"), *row_key())
    unique_docs = join_on_row_key(
        keyed_docs, canonical_keys.filter("count = 1"), "left_semi"
    ).select("doc")
    duplicate_keys = canonical_keys.filter("count > 1")
    if not duplicate_keys.isEmpty():
        first_doc = min_by("doc", to_json("doc")).alias("doc")
        deduplicated = (
            join_on_row_key(keyed_docs, duplicate_keys, "left_semi")
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(first_doc)
        )
        unique_docs = unique_docs.union(deduplicated.select("doc"))
    return unique_docs.select("doc.*")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = select_keyed_texts(docs)
    summary_udf = make_text_udf(
        partial(summarise, similarity=similarity), SUMMARY_SCHEMA
    )
    with_summary = texts.select(
        "doc_id", *ROW_KEY_COLUMNS, summary_udf("text").alias("summary")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        summaries = materialize(
            with_summary.select("doc_id", *ROW_KEY_COLUMNS, "summary.*")
        )

    nodes = _deduplicate_shingle_sets(summaries)
    members = bucket_members(nodes)
    candidate_sets = _load_shingle_sets(
        texts, nodes.join(choose_hubs(members), "node"), similarity
    )
    components = connected_components(
        find_verified_edges(members, candidate_sets, similarity)
    )

    doc_key = struct(*ROW_KEY_COLUMNS, "doc_id")
    node_components = nodes.join(components, "node", "left").select(
        "digest", doc_key.alias("own"), coalesce("component", "node").alias("component")
    )
    canonical_keys = node_components.groupBy("component").agg(
        F.min("own").alias("first")
    )
    digest_lookup = salted_join(
        node_components, canonical_keys, ["component"], "digest"
    ).select("digest", "first")
    canonical_key = coalesce("first", doc_key)
    return salted_join(summaries, digest_lookup, ["digest"], "id_order", "left").select(
        "doc_id",
        "n_shingles",
        canonical_key.doc_id.alias("component_id"),
        (canonical_key == doc_key).alias("kept"),
        *ROW_KEY_COLUMNS,
    )


def _deduplicate_shingle_sets(summaries: DataFrame) -> DataFrame:
    """Keep the first row per distinct shingle set and assign it a ``node`` id.

    The result is materialized to keep the generated ids stable.
    """
    first_row = F.min(struct(*ROW_KEY_COLUMNS, "doc_id", "n_shingles", "bands")).alias(
        "first"
    )
    distinct_sets = summaries.filter("n_shingles > 0").groupBy("digest").agg(first_row)
    node_id = monotonically_increasing_id().alias("node")
    return materialize(distinct_sets.select(node_id, "digest", "first.*"))


def _load_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    compute_shingles = partial(shingle_sets, shingle_words=similarity.shingle_words)
    candidates = materialize(
        nodes.select(*ROW_KEY_COLUMNS, "node", "hub", "n_shingles", "bands")
    )
    candidate_texts = join_on_row_key(
        texts, candidates.select(*ROW_KEY_COLUMNS), "left_semi"
    ).dropDuplicates(list(ROW_KEY_COLUMNS))
    shingles = make_text_udf(compute_shingles, "array<bigint>")("text").alias(
        "shingles"
    )
    nodes_with_text = candidate_texts.join(candidates, list(ROW_KEY_COLUMNS))
    with limit_arrow_batch_size(texts.sparkSession):
        return materialize(
            nodes_with_text.select("node", "hub", "n_shingles", "bands", shingles)
        )
