"""Executor-side helpers to select, extract and search bundles of consecutive suffixes.

A bundle stores a document's ``words`` in the range [``start``, ``stop``) and represents the
suffixes that have a full window in that range. ``lead`` is the offset from ``start`` to the anchor,
an n-gram shared by all of those windows (initially their minimizer), and ``prefix`` is its hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    to_list_array,
    merge_spans,
    counts_to_offsets,
    offsets_to_parent_indices,
    iter_chunk_slices,
    ranges,
    mark_run_starts,
)
from riskloom.llm.corpus import ROW_KEY_COLUMNS
from riskloom.llm.suffixes import SuffixTree
from riskloom.llm.words import Words, rolling_hashes

BUNDLE_SCHEMA = """id_order long, text_hash long,
    start long, stop long, lead long, prefix long, words string"""

_BUNDLES_PER_BATCH = 16_384


class _SuffixRuns(NamedTuple):
    """Runs of suffixes that share an anchor. Positions are word offsets across the whole batch."""

    firsts: np.ndarray
    counts: np.ndarray
    leads: np.ndarray
    prefixes: np.ndarray


def lead_prefixes(texts: pa.Array, window: int, width: int) -> pa.ListArray:
    """Return the prefix hashes of each text's bundles, with up to ``width`` suffixes per bundle."""
    words = Words.of(texts)
    runs = _find_widest_runs(words, window, width)
    return to_list_array(runs.prefixes, runs.firsts.searchsorted(words.offsets))


def cut_marked_bundles(
    batches: Iterator[pa.RecordBatch], window: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bundles listed in each document's ``marks``.

    A mark packs the bundle index into its low 32 bits and the number of extra salt buckets
    (``lanes`` - 1) into its high 32 bits.
    """
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        words = Words.of(docs["text"])
        runs = _find_widest_runs(words, window, width)
        marks = docs["marks"].flatten().to_numpy()
        doc_idx = offsets_to_parent_indices(docs["marks"].offsets.to_numpy())
        run_idx = runs.firsts.searchsorted(words.offsets)[doc_idx] + (
            marks & 0xFFFFFFFF
        )
        for offset in range(0, len(marks), _BUNDLES_PER_BATCH):
            rows = slice(offset, offset + _BUNDLES_PER_BATCH)
            selected = _SuffixRuns(*(column[run_idx[rows]] for column in runs))
            bundles = _build_bundle_columns(
                words, selected, -words.offsets[doc_idx[rows]], window
            )
            row_keys = {
                name: docs[name].take(doc_idx[rows]) for name in ROW_KEY_COLUMNS
            }
            yield pa.record_batch(
                row_keys | bundles | {"lanes": (marks[rows] >> 32) + 1}
            )


def search_subtree(bundles: pa.Table, window: int, narrower: int) -> pa.Table:
    """Build a group's suffix subtree and find windows that also occur in an earlier document.

    Returns the duplicate spans with null ``words``. If a prefix is salted across multiple buckets
    (``lanes``), its other suffixes may still have an earlier match in another bucket, so they are
    returned as bundles of up to ``narrower`` suffixes.
    """
    # Dictionary-encode the text so that identical bundles share suffix tree leaves.
    texts = bundles["words"].combine_chunks().dictionary_encode()
    words = Words.of(texts.dictionary)
    text_idx = texts.indices.to_numpy()
    tree = SuffixTree.of(words, across_texts=True)
    offsets = counts_to_offsets(words.counts[text_idx] - window + 1)
    bundle_idx = offsets_to_parent_indices(offsets)
    suffix_offsets = np.arange(len(bundle_idx)) - offsets[bundle_idx]
    ids, starts, anchors, num_buckets = (
        bundles[name].to_numpy()[bundle_idx]
        for name in ("id_order", "start", "lead", "lanes")
    )

    nodes = tree.nodes_at(window)[
        tree.text_starts[text_idx][bundle_idx] + suffix_offsets
    ]
    min_ids = np.full(len(tree.order), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, nodes, ids)
    is_duplicate = ids > min_ids[nodes]

    def get_row_keys(leaves: np.ndarray) -> dict:
        return {
            name: bundles[name].take(bundle_idx[leaves]) for name in ROW_KEY_COLUMNS
        }

    run_starts, counts = _find_marked_runs(is_duplicate, bundle_idx)
    span_starts = (starts + suffix_offsets)[run_starts]
    duplicates = get_row_keys(run_starts) | {
        "start": span_starts,
        "stop": span_starts + counts + window - 1,
    }

    # Identical windows have the same offset from their anchors, so their new anchors also match.
    anchors -= (anchors - suffix_offsets) // narrower * narrower
    group_ids = np.cumsum(mark_run_starts(bundle_idx) | mark_run_starts(anchors))
    run_starts, counts = _find_marked_runs(~is_duplicate & (num_buckets > 1), group_ids)
    text_starts = words.offsets[text_idx[bundle_idx[run_starts]]]
    new_anchors = text_starts + anchors[run_starts]
    prefixes = (
        _hash_prefixes(words, window, narrower)[new_anchors]
        if len(run_starts)
        else new_anchors
    )
    runs = _SuffixRuns(
        text_starts + suffix_offsets[run_starts], counts, new_anchors, prefixes
    )
    unresolved = get_row_keys(run_starts) | _build_bundle_columns(
        words, runs, starts[run_starts] - text_starts, window
    )
    return pa.concat_tables(
        [pa.table(unresolved), pa.table(duplicates)], promote_options="default"
    )


def _hash_prefixes(words: Words, window: int, width: int) -> np.ndarray:
    return rolling_hashes(words.hashes(), window - width + 1).view(np.int64)


def _find_widest_runs(words: Words, window: int, width: int) -> _SuffixRuns:
    prefixes = _hash_prefixes(words, window, width)
    # Pack the position into the low 32 bits so the sliding minimum picks the leftmost lowest hash.
    minimizers = prefixes >> 32 << 32 | np.arange(len(prefixes))
    span = 1
    while span < width:
        step = min(span, width - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    suffixes = ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))
    anchors = minimizers[suffixes] & 0xFFFFFFFF
    run_starts = np.flatnonzero(mark_run_starts(anchors))
    counts = np.diff(run_starts, append=len(suffixes))
    return _SuffixRuns(
        suffixes[run_starts], counts, anchors[run_starts], prefixes[anchors[run_starts]]
    )


def _find_marked_runs(
    mask: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of True within a group. ``group_ids`` must be sorted."""
    # Adding the group ID leaves a gap at each boundary, so runs never merge across groups.
    positions = np.arange(len(mask)) + group_ids
    starts, stops = merge_spans(positions[mask], positions[mask] + 1)
    return positions.searchsorted(starts), stops - starts


def _build_bundle_columns(
    words: Words, runs: _SuffixRuns, shifts: np.ndarray, window: int
) -> dict:
    """Build the bundle columns, adding ``shifts`` to convert batch offsets to document offsets."""
    (text_bytes, byte_offsets), stops = (
        words.spaced(),
        runs.firsts + runs.counts + window - 1,
    )
    byte_ranges = zip(
        byte_offsets[runs.firsts].tolist(), (byte_offsets[stops] - 1).tolist()
    )
    return {
        "start": runs.firsts + shifts,
        "stop": stops + shifts,
        "lead": runs.leads - runs.firsts,
        "prefix": runs.prefixes,
        "words": pa.array([text_bytes[a:b] for a, b in byte_ranges], pa.binary()).view(
            pa.string()
        ),
    }
