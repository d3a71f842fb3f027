"""A word-level suffix tree, stored as a suffix array and a longest common prefix (LCP) array.

The two forms are equivalent: the leaves are the sorted suffixes, and an internal node of depth d is
a maximal interval of suffixes sharing a d-word prefix (Abouelhoda, Kurtz and Ohlebusch, 2004).
"""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import offsets_to_parent_indices, mark_run_starts
from riskloom.llm.words import Words


@dataclass(frozen=True)
class SuffixTree:
    """A generalised suffix tree over concatenated texts, each followed by a unique terminator.

    ``text_starts`` holds the position of each text's first word, then the total length. ``order``
    is the suffix array, and ``common[i]`` is the LCP length of leaf ``i`` and its predecessor.
    """

    text_starts: np.ndarray
    order: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, words: Words, across_texts: bool) -> "SuffixTree":
        """Build the tree. Unless ``across_texts`` is set, each text gets a disjoint subtree."""
        text_indices = offsets_to_parent_indices(words.offsets)
        codes = words.encoded().indices.to_numpy().astype(np.int64)
        text_starts = words.offsets + np.arange(len(words.offsets))
        symbols = -1 - np.arange(text_starts[-1])
        symbols[np.arange(len(codes)) + text_indices] = (
            codes if across_texts else text_indices << 32 | codes
        )
        suffix_array = _sort_suffixes(symbols)
        return cls(text_starts, suffix_array, _compute_lcp(symbols, suffix_array))

    def repeat_lengths(self) -> np.ndarray:
        """Return the length of the longest repeat at each position (its leaf's parent depth)."""
        return self._by_position(np.maximum(self.common, np.roll(self.common, -1)))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each position, the id of its highest ancestor at least ``depth`` deep."""
        return self._by_position(np.cumsum(self.common < depth) - 1)

    def _by_position(self, leaf_values: np.ndarray) -> np.ndarray:
        values = np.empty_like(leaf_values)
        values[self.order] = leaf_values
        return values


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each round."""
    size = len(symbols)
    suffix_array = np.arange(size)
    active_indices = np.arange(size)
    rank = np.empty(size, np.int64)
    keys, depth = symbols, 1
    while len(active_indices):
        key_order = keys.argsort()
        suffix_array[active_indices] = suffixes = suffix_array[active_indices][
            key_order
        ]
        is_run_start = mark_run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(active_indices * is_run_start)
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        active_indices = active_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return suffix_array


def _compute_lcp(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Compute the LCP array, comparing suffixes only for irreducible LCP values.

    A value is irreducible if its match does not continue the match at the previous position.
    These values sum to O(n log n) words (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(symbols))
    predecessor = np.empty_like(suffix_array)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    has_match = (symbols == symbols[predecessor]) & (symbols >= 0)
    is_reducible = np.roll(has_match, 1) & (predecessor == np.roll(predecessor, 1) + 1)

    match_ends = positions.copy()
    active = np.flatnonzero(has_match & ~is_reducible)
    match_length = 1
    while len(active):
        lookahead = match_length + np.arange(
            min(match_length, len(symbols) // len(active))
        )
        next_symbols = symbols.take(active[:, None] + lookahead, mode="clip")
        mismatches = next_symbols != symbols.take(
            predecessor[active, None] + lookahead, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_ends[active[has_mismatch]] += match_length + mismatches[
            has_mismatch
        ].argmax(axis=1)
        active = active[~has_mismatch]
        match_length = match_length + len(lookahead)
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]
