"""Extract the main text of web pages using per-host wrapper induction.

Every page contributes to its host's wrapper. Pages with the same shape are merged map-side, and the
result is order-independent. Different shapes are then aligned sequentially in a fixed order, in
buckets that are merged level by level. This spreads the largest host across many tasks and keeps
the wrapper independent of the partitioning. Only wrappers and their keys are shuffled in this step.

A wrapper keeps every term that pages can share, so it grows with the number of layouts on its host.
Keys that occur on only one page, such as generated ids, are counted up front and excluded: nothing
could align with them, and their statistics are available from the page itself.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    length,
    make_valid_utf8,
)

from riskloom.llm import wrappers
from riskloom.llm.arrays import iter_chunk_slices
from riskloom.llm.article import extract_main_text
from riskloom.llm.corpus import salted_join, text_or_empty
from riskloom.llm.markup import parse_page
from riskloom.llm.url_filter import extract_host
from riskloom.llm.wrappers import Term
from riskloom.scratch import materialize

_WRAPPER_SCHEMA = "host string, shape long, wrapper binary"
_SHAPE_SCHEMA = f"{_WRAPPER_SCHEMA}, pages long, keys array<string>"
# Buckets per host at each merge level; each count divides the previous one.
_MERGE_BUCKET_COUNTS = (4_096, 64, 1)
_TERMS_PER_TASK = 200_000
_WRAPPERS_PER_BATCH = 256
_WRAPPER_CACHE_SIZE = 128


def extract_articles(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and its ``n_chars`` for each row.

    The main text is the article without menus, headers, footers, sidebars, notices, ads, forms,
    scripts and reader comments. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined by ``\\n``. ``host_wrappers`` takes the output of
    ``learn_wrappers``; if omitted, wrappers are learned from these pages. A page with no host or
    wrapper is used as its own wrapper.

    Null HTML and HTML with no article produce empty text. Malformed markup is parsed on a
    best-effort basis. Every row is returned, regardless of its id. Other columns are ignored, and
    empty input produces an empty result.
    """
    wrapper_lookup = (
        learn_wrappers(pages) if host_wrappers is None else host_wrappers
    ).select("host", "wrapper")
    joined = salted_join(_with_host(pages), wrapper_lookup, ["host"], "url", "left")
    text = arrow_udf(_extract_texts, "string")("html", "wrapper").alias("text")
    extracted = joined.select("page_id", "url", text)
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a serialized ``wrapper`` for each ``host``.

    Deserialize it with ``wrappers.from_bytes``, then use ``str`` to inspect it.
    """
    host_pages = _with_host(pages).filter("host <> ''").select("host", "html")
    shapes = materialize(host_pages.mapInArrow(_merge_equal_shapes, _SHAPE_SCHEMA))
    partial_wrappers = shapes.drop("pages", "keys").join(
        _find_single_page_keys(shapes), ["host", "shape"], "left"
    )
    for n_buckets in _MERGE_BUCKET_COUNTS:
        partial_wrappers = (
            partial_wrappers.withColumn("lane", col("shape") % n_buckets)
            .repartition("host", "lane")
            .sortWithinPartitions("host", "lane", "shape")
            .mapInArrow(_merge_buckets, _WRAPPER_SCHEMA)
        )
    return partial_wrappers.drop("shape")


def _with_host(pages: DataFrame) -> DataFrame:
    url, html = (make_valid_utf8(text_or_empty(name)) for name in ("url", "html"))
    return pages.select(
        "page_id", "url", extract_host(url).alias("host"), html.alias("html")
    )


def _find_single_page_keys(shapes: DataFrame) -> DataFrame:
    """Collect the keys that occur on only one page of a host, grouped by ``host`` and ``shape``."""
    return (
        shapes.select("host", "shape", "pages", explode("keys").alias("key"))
        .groupBy("host", "key")
        .agg(F.sum("pages").alias("pages"), F.min("shape").alias("shape"))
        .filter("pages = 1")
        .groupBy("host", "shape")
        .agg(collect_list("key").alias("unshared"))
    )


def _merge_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[tuple[str, int], Term] = {}
    n_buffered_terms = 0
    for row in _iter_rows(batches, "html"):
        page = wrappers.expression_of(parse_page(row["html"]))
        terms = page.walk()
        for term in terms:
            term.texts.clear()
        signature = " ".join(f"{term.key} {len(term.body)}" for term in terms)
        key = row["host"], xxhash.xxh3_64_intdigest(signature.encode()) >> 1
        if key in merged:
            wrappers.generalise(merged[key], page)
        else:
            merged[key], n_buffered_terms = page, n_buffered_terms + len(terms)
        if n_buffered_terms > _TERMS_PER_TASK:
            yield from _to_shape_batches(merged)
            merged, n_buffered_terms = {}, 0
    yield from _to_shape_batches(merged)


def _merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each bucket into one wrapper, using the bucket id as its ``shape`` at the next level."""

    def load_wrapper(row: dict) -> Term:
        single_page_keys = set(row.get("unshared") or ())
        return wrappers.remove_keys(
            wrappers.from_bytes(row["wrapper"]), single_page_keys
        )

    def merge_shape(rows: Iterable[dict]) -> Term:
        return reduce(wrappers.generalise, map(load_wrapper, rows))

    def merge_bucket(rows: Iterable[dict]) -> Term:
        shapes = (
            merge_shape(shape_rows)
            for _, shape_rows in groupby(rows, itemgetter("shape"))
        )
        return reduce(wrappers.generalise, shapes)

    buckets = groupby(_iter_rows(batches, "wrapper"), itemgetter("host", "lane"))
    return _to_wrapper_batches((key, merge_bucket(rows)) for key, rows in buckets)


def _extract_texts(pages: pa.Array, stored: pa.Array) -> pa.Array:
    load_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(wrappers.from_bytes)

    def extract_text(html: str, wrapper: bytes | None) -> str:
        page = wrappers.expression_of(parse_page(html))
        if wrapper is not None:
            wrappers.match(page, load_wrapper(wrapper))
        return extract_main_text(page)

    text_chunks = (
        map(extract_text, pages[s].to_pylist(), stored[s].to_pylist())
        for s in iter_chunk_slices(pages)
    )
    return pa.concat_arrays(
        [pa.array(list(chunk), pa.string()) for chunk in text_chunks]
    )


def _iter_rows(
    batches: Iterator[pa.RecordBatch], payload_column: str
) -> Iterator[dict]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch[payload_column]):
            yield from batch[chunk_slice].to_pylist()


def _to_shape_batches(merged: dict[tuple[str, int], Term]) -> Iterator[pa.RecordBatch]:
    shape_iter = iter(merged.values())
    for batch in _to_wrapper_batches(merged.items()):
        shapes = list(islice(shape_iter, len(batch)))
        page_counts = pa.array([shape.pages for shape in shapes], pa.int64())
        keys = pa.array(
            [[*wrappers.named_keys(shape)] for shape in shapes], pa.list_(pa.string())
        )
        yield batch.append_column("pages", page_counts).append_column("keys", keys)


def _to_wrapper_batches(
    merged: Iterable[tuple[tuple[str, int], Term]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"host": host, "shape": shape, "wrapper": wrappers.to_bytes(wrapper)}
        for (host, shape), wrapper in merged
    )
    while batch := list(islice(rows, _WRAPPERS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)
