"""Vectorised word splitting for text batches, using flat arrays instead of per-word objects."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.arrays import counts_to_offsets, scramble

_SPACE, _TAB, _NEWLINE, _RETURN = b" \t\n\r"
_FIRST_LETTER = ord("a")
_LETTERS = 26
_CASE_BIT = 0x20
# Base of the polynomial rolling hash over word hashes; any odd number with well-mixed bits works.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """A batch of texts split on ASCII whitespace.

    ``data`` holds the newline-terminated UTF-8 texts, with their boundaries in ``text_offsets``.
    Word ``i`` is ``data[starts[i]:stops[i]]``, and ``offsets`` delimits the words of each text.
    """

    data: np.ndarray
    in_word: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split one or more non-null texts into words."""
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, newline
        )
        _, offset_buffer, data_buffer = terminated.buffers()
        text_offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
        data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        in_word = (data != _SPACE) & ((data < _TAB) | (data > _RETURN))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, stops = boundaries[0::2], boundaries[1::2]
        return cls(
            data,
            in_word,
            text_offsets,
            starts,
            stops,
            starts.searchsorted(text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def cut_before(self, punctuation: bytes) -> "Words":
        """Split words further wherever an ASCII ``punctuation`` byte follows an ASCII letter."""
        is_letter = (self.data | _CASE_BIT) - np.uint8(_FIRST_LETTER) < _LETTERS
        after_letters = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & self.in_word[1:]) + 1
        )
        split_points = after_letters[
            np.isin(self.data[after_letters], list(punctuation))
        ]
        insert_indices = self.starts.searchsorted(split_points)
        starts = np.insert(self.starts, insert_indices, split_points)
        stops = np.insert(self.stops, insert_indices - 1, split_points)
        offsets = starts.searchsorted(self.text_offsets)
        return replace(self, starts=starts, stops=stops, offsets=offsets)

    def encoded(self) -> pa.DictionaryArray:
        """Return all words as a dictionary-encoded array."""
        words = _to_binary_array(
            self.data[self.in_word], counts_to_offsets(self.stops - self.starts)
        )
        return words.dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        encoded = self.encoded()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words as bytes with one space after each, and the words' byte offsets."""
        keep_mask = self.in_word.copy()
        keep_mask[self.stops] = True
        data = self.data[keep_mask]
        offsets = counts_to_offsets(self.stops - self.starts + 1)
        data[offsets[1:] - 1] = _SPACE
        return data.tobytes(), offsets

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-blank line's text index and a dictionary code shared by equal lines."""
        offsets = np.concatenate([[0], np.flatnonzero(self.data == _NEWLINE) + 1])
        codes = (
            _to_binary_array(self.data, offsets).dictionary_encode().indices.to_numpy()
        )
        text_indices = self.text_offsets.searchsorted(offsets[:-1], "right") - 1
        has_word = np.diff(self.starts.searchsorted(offsets)) > 0
        return text_indices[has_word], codes[has_word]

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.text_offsets[:-1], dtype=np.int64)


def rolling_hashes(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Hash the ``window`` words starting at each position, zero-padding past the end."""
    padded = np.concatenate([word_hashes, np.zeros(window, np.uint64)])
    combined = word_hashes.copy()
    for offset in range(1, window):
        combined *= np.uint64(_HASH_BASE)
        combined += padded[offset : offset + len(combined)]
    return scramble(combined)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
