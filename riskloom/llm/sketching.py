"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

A sketch of t coordinates is filled in up to 2t passes over a set. In each of the first t, every
element is hashed into a random bin, and each bin keeps the minimum hash from the earliest pass that
hit it. Pass t + i assigns all elements to bin i, so no coordinate stays empty. Processing stops
once all bins are filled, after O(|set| + t log t) expected work. Two sketches match at a coordinate
with probability equal to the sets' Jaccard similarity, and the number of matches satisfies Chernoff
bounds.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    ranges,
    mark_run_starts,
    scramble,
    to_struct_array,
)
from riskloom.llm.words import Words, rolling_hashes
from riskloom.settings import SEED

SUMMARY_SCHEMA = "digest binary, n_shingles bigint, bands array<bigint>"

_VALUE_BITS = 40
_EMPTY_BIN = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Which texts are near duplicates, and how surely they are found.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    ``threshold`` or more. Sketches get as many bands of ``band_size`` coordinates as it takes for a
    pair exactly at the threshold to share none with a chance of about ``miss_rate`` at most.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_size: int = 5
    miss_rate: float = 1e-6
    seed: int = SEED

    def __post_init__(self):
        if min(self.shingle_words, self.band_size) < 1:
            raise ValueError("Shingles and bands cannot be empty.")
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("Needs 0 < threshold <= 1 and 0 < miss_rate < 1.")

    @property
    def bands(self) -> int:
        """The number of bands in a sketch."""
        band_miss_rate = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def links(self, intersection_size, size, other_size):
        """Check the Jaccard threshold with exact arithmetic. Accepts scalars, arrays or columns."""
        threshold = Fraction(str(self.threshold)).limit_denominator()
        return (
            intersection_size * threshold.denominator
            >= (size + other_size - intersection_size) * threshold.numerator
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text shorter than ``shingle_words`` yields a single shingle; a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so a short one hashes normally without its window overlapping the next.
    text_offsets = counts_to_offsets(words.counts + shingle_words)
    padded_hashes = np.zeros(text_offsets[-1], np.uint64)
    padded_hashes[ranges(text_offsets[:-1], words.counts)] = words.hashes()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = rolling_hashes(padded_hashes, shingle_words)[
        ranges(text_offsets[:-1], shingle_counts)
    ].view(np.int64)

    offsets = counts_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    distinct_mask = mark_run_starts(shingles) | mark_run_starts(
        offsets_to_parent_indices(offsets)
    )
    return to_list_array(
        shingles[distinct_mask], counts_to_offsets(distinct_mask)[offsets]
    )


def compute_sketches(sets: pa.ListArray, n_bins: int, seed: int) -> np.ndarray:
    """Sketch each set into a row of ``n_bins`` coordinates. Rows for empty sets are undefined."""
    sketches = np.full((len(sets), n_bins), _EMPTY_BIN)
    elements = sets.flatten().to_numpy().view(np.uint64)
    set_indices = offsets_to_parent_indices(sets.offsets.to_numpy())
    unfilled = sets.value_lengths().to_numpy() > 0
    for pass_index in range(2 * n_bins):
        if not len(elements):
            break
        salt = np.uint64(xxhash.xxh3_64_intdigest(f"{seed}:{pass_index}".encode()))
        hashes = scramble(elements ^ salt)
        high_bits = (hashes >> np.uint64(_VALUE_BITS)).view(np.int64)
        bin_indices = (
            high_bits * n_bins >> (64 - _VALUE_BITS)
            if pass_index < n_bins
            else pass_index - n_bins
        )
        values = (
            hashes.view(np.int64) & (2**_VALUE_BITS - 1) | pass_index << _VALUE_BITS
        )
        np.minimum.at(sketches.reshape(-1), set_indices * n_bins + bin_indices, values)

        still_unfilled = sketches[unfilled].max(axis=1) == _EMPTY_BIN
        if not still_unfilled.all():
            unfilled[unfilled] = still_unfilled
            active_mask = unfilled[set_indices]
            elements = elements[active_mask]
            set_indices = set_indices[active_mask]
    return sketches


def summarise(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    """Reduce each text's shingle set to a 128-bit digest, its size and one LSH bucket per band."""
    sets = shingle_sets(texts, similarity.shingle_words)
    sketches = compute_sketches(
        sets, similarity.bands * similarity.band_size, similarity.seed
    )
    buckets = scramble(
        np.arange(len(sets) * similarity.bands, dtype=np.uint64) % similarity.bands
    )
    for coordinate in sketches.view(np.uint64).reshape(-1, similarity.band_size).T:
        buckets = scramble(buckets ^ coordinate)

    shingles = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy()
    return to_struct_array(
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets)
            ]
        ),
        n_shingles=np.diff(offsets).astype(np.int64),
        bands=to_list_array(
            buckets.view(np.int64), np.arange(len(sets) + 1) * similarity.bands
        ),
    )
