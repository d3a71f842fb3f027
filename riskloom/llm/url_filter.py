"""URL filtering with allow and block rules on host and path.

Rules are stored in a trie: host labels from the top-level domain down, then path segments. The trie
is broadcast, so pages are evaluated without a shuffle, and lookup time depends on the URL length
rather than the number of rules. Only the host and path are sent to Python workers.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
    when,
)

from riskloom import limits
from riskloom.llm.corpus import text_or_empty
from riskloom.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = "length long, host_length long, blocks boolean, rule string"
_MATCH_TYPE = pa.struct(
    {
        "length": pa.int64(),
        "host_length": pa.int64(),
        "blocks": pa.bool_(),
        "rule": pa.string(),
    }
)
# Conservative estimate of the Python memory overhead per edge or rule, excluding its characters.
_ENTRY_BYTES = 300
# Sentinel edge from a host node to its paths. It cannot collide with a host label or path segment.
_PATH_EDGE_LABEL = "/"


class Rule(NamedTuple):
    """A ``verdict`` for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def evaluate_urls(
    pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The longest matching rule (host plus path) applies. Ties go to the longer host, then to block
    rules. If no rule matches, the verdict is ``default``. Rule sets that exceed the broadcast size
    limit are applied in multiple passes.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and the path from there to the next ``?`` or ``#``. Both are matched literally, so a
    port is part of the host. Both are empty if the URL is null or has no ``://``. Rows are
    evaluated independently, regardless of id. Other columns are ignored, and empty input yields an
    empty result.
    """
    _validate_verdict(default)
    url = make_valid_utf8(text_or_empty("url"))
    evaluated = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        lit(None).cast(f"struct<{_MATCH_SCHEMA}>").alias("best"),
    )
    for chunk_index, chunk in enumerate(_chunk_rules(rules)):
        previous = materialize(evaluated) if chunk_index else evaluated
        match = _make_match_udf(pages.sparkSession, chunk)("host", "path")
        evaluated = previous.withColumn("best", greatest("best", match))

    verdict = when(col("best.blocks"), BLOCK).when(~col("best.blocks"), ALLOW)
    verdict = verdict.otherwise(default).alias("verdict")
    return evaluated.select("page_id", "host", "path", "best.rule", verdict)


def extract_host(url: Column) -> Column:
    """Return the URL's host with ASCII letters lowercased, or an empty string if it has none."""
    return translate(
        regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is '{ALLOW}' or '{BLOCK}', not {verdict!r}.")


def _chunk_rules(rules: Iterable[Rule]) -> Iterator[list[Rule]]:
    """Validate the rules and split them into chunks whose tries are small enough to broadcast."""
    lowercase_table = str.maketrans(ascii_uppercase, ascii_lowercase)
    chunk, chunk_bytes = [], 0
    for verdict, host, path in rules:
        _validate_verdict(verdict)
        if not host:
            raise ValueError(f"The rule for the path {path!r} has no host.")
        chunk.append(Rule(verdict, host.translate(lowercase_table), path))
        chunk_bytes += 2 * len(host + path) + _ENTRY_BYTES * (
            host.count(".") + path.count("/") + 3
        )
        if chunk_bytes >= limits.BROADCAST_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _make_match_udf(spark: SparkSession, rules: list[Rule]):
    broadcast_trie = spark.sparkContext.broadcast(_build_trie(rules))

    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        edges, rules_by_node = broadcast_trie.value
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        best_matches = [
            max(_iter_matches(edges, rules_by_node, *url), default=None) for url in urls
        ]
        return pa.array(best_matches, _MATCH_TYPE)

    return arrow_udf(find_longest_match, _MATCH_SCHEMA)


def _build_trie(rules: list[Rule]) -> tuple[dict, dict]:
    """Return the trie's edges, as ``(node, label) -> child``, and the rules ending at each node.

    The last segment of a rule's path is matched as a prefix, so each node's rules are indexed by
    prefix length and then by prefix.
    """
    edges, rules_by_node = {}, {}
    for verdict, host, path in rules:
        *segments, prefix = path.split("/")
        node = 0
        for label in (*reversed(host.split(".")), _PATH_EDGE_LABEL, *segments):
            node = edges.setdefault((node, label), len(edges) + 1)
        match = (len(host + path), len(host), verdict == BLOCK, host + path)
        rules_by_prefix = rules_by_node.setdefault(node, {}).setdefault(len(prefix), {})
        rules_by_prefix[prefix] = max(match, rules_by_prefix.get(prefix, match))
    return edges, rules_by_node


def _iter_matches(
    edges: dict, rules_by_node: dict, host: str, path: str
) -> Iterator[tuple]:
    host_node, segments = 0, path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := edges.get((host_node, label))) is None:
            return
        node = edges.get((host_node, _PATH_EDGE_LABEL))
        for segment in segments:
            if node is None:
                break
            for prefix_length, rules_by_prefix in rules_by_node.get(node, {}).items():
                if match := rules_by_prefix.get(segment[:prefix_length]):
                    yield match
            node = edges.get((node, segment))
