"""Encode texts as token ids inside a Spark task, using a ``tokenizers`` file."""

import os
from itertools import chain, product
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.arrays import to_list_array, counts_to_offsets
from riskloom.llm.words import Words

# Approximate size limit for each task's cache of words and their token ids.
MEMORY_BYTES = 64 * 2**20

_WORDS_PER_CALL = 256
_TEXTS_PER_CALL = 64
_PROBE_WORDS = ("The", "naïve", "it's", "1.5", "!?", "\u0301x")
_PROBE_GAPS = (" ", "\t", "\n", "\v", "\f", "\r", " \n ")
_SEPARATOR = "~"


class Encoder:
    """Produces exactly the tokenizer's ids for full texts, without adding special tokens.

    Many tokenizers discard whitespace and never merge across it. For those, each distinct word is
    encoded once and cached, which is several times faster. If the tokenizer also splits letters
    from trailing punctuation, cache keys are split the same way. All other tokenizers receive the
    texts unchanged.
    """

    def __init__(self, tokenizer_json: str):
        # Spark runs one task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = self._ignores_gaps()
        self._marks = "".join(filter(self._starts_a_piece, punctuation)).encode()
        self._ends_word = self._word_end_marks()
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must be non-null."""
        if not self.by_word:
            batch_starts = range(0, len(texts), _TEXTS_PER_CALL)
            batches = (
                texts[start : start + _TEXTS_PER_CALL].to_pylist()
                for start in batch_starts
            )
            return pa.concat_arrays([self._encode_each(batch) for batch in batches])
        words = Words.of(texts).cut_before(self._marks)
        dict_encoded = words.encoded()
        word_ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            word_ids.values, word_ids.offsets.to_numpy()[words.offsets]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ignores_gaps(self) -> bool:
        return len(self._ids(_SEPARATOR)) == 1 and all(
            self._ids(f"{space}{left}{space}{right}{space}")
            == self._ids(left) + self._ids(right)
            for left, space, right in product(_PROBE_WORDS, _PROBE_GAPS, _PROBE_WORDS)
        )

    def _starts_a_piece(self, char: str) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        return (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str(f"The{char}")) == 2
            and not any(char in token.content for token in added_tokens.values())
            and all(
                self._ids(f"The{char}{suffix}")
                == self._ids("The") + self._ids(char + suffix)
                for suffix in ("", "s", *_PROBE_WORDS)
            )
        )

    def _word_end_marks(self) -> np.ndarray | None:
        """Return a mask of end-of-word token ids, or None unless every byte has such a token."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        if not suffix or any(
            byte + suffix not in vocabulary for byte in ByteLevel.alphabet()
        ):
            return None
        word_end_ids = [
            token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct words, encoding only cache misses."""
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.utf8_is_alpha(words.take(misses).view(pa.large_string()))
        misses = misses[pc.sort_indices(is_alpha).to_numpy()]
        new_words = words.take(misses)
        cache_indices[misses] = len(self._words) + np.arange(len(new_words))

        texts = (
            new_words.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        batch_starts = range(0, len(texts), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(texts[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        # Frequent words appear early, so a full cache needs no eviction and just stops growing.
        if self._words.nbytes + self._word_ids.nbytes < MEMORY_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as one text, splitting on end-of-word tokens if each word has exactly one."""
        if self._ends_word is not None and "".join(words).isalpha():
            ids = np.array(self._ids(" ".join(words)), np.int32)
            end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
            if len(end_offsets) == len(words):
                return to_list_array(ids, np.concatenate([[0], end_offsets]))
        return self._encode_separated(words)

    def _encode_separated(self, words: list[str]) -> pa.ListArray:
        """Encode words as one delimited text, or individually if any word yields the separator id."""
        ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), np.int32)
        sep_indices = np.flatnonzero(ids == ids[-1])
        if len(sep_indices) != len(words):
            return self._encode_each(words)
        return to_list_array(
            np.delete(ids, sep_indices),
            np.concatenate([[0], sep_indices - np.arange(len(sep_indices))]),
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids, counts_to_offsets([len(encoding) for encoding in encodings])
        )
