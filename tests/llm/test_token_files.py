"""Test that token IDs read from packed files exactly match the tokenizer output."""

import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, pre_tokenizers

from riskloom.llm import encoding, jobs
from riskloom.llm.bit_packing import pack, unpack, required_bit_width
from riskloom.llm.encoding import Encoder
from riskloom.llm.token_files import ShardLayout, TokenStore
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_random_words

BY_WORD = jobs.TOKENIZER_NAME
BY_BYTE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\v\r\x1c\x85\u00a0\u0301'~Σ1.", "'s", "the", "<|endoftext|>"]
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_without_special_tokens(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module", params=[BY_WORD, BY_BYTE])
def both(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    assert encoder.by_word == (request.param == BY_WORD)
    return encoder, Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("width", range(1, 33))
def test_unpacks_slices_at_every_bit_width(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 2**width, 36), 2**width - 1
    )
    payload = pack(ids, width)
    assert (
        len(payload) == -(-37 * width // 8)
        and required_bit_width(2**width - 1) == width
    )
    for start, count in [(0, 37), (0, 0), (5, 9), (36, 1)]:
        assert (
            unpack(payload, width, start, count).tolist()
            == ids[start : start + count].tolist()
        )


def test_rejects_out_of_range_ids_and_offsets():
    with pytest.raises(ValueError, match="do not fit"):
        pack(np.array([8]), 3)
    with pytest.raises(IndexError):
        unpack(bytes(3), 3, 8, 1)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1
    )
)
def test_word_cache_preserves_token_ids(both, texts):
    encoder, tokenizer = both
    assert encoder.encode(pa.array(texts)).to_pylist() == encode_without_special_tokens(
        tokenizer, texts
    )


def test_unicode_words_match_tokenizer(both):
    encoder, tokenizer = both
    letters = [letter for letter in map(chr, range(0x3000)) if letter.isalpha()]
    # Lowercasing the dotted capital I produces a combining mark that splits the word.
    texts = [f"a{letter}b {letter}" for letter in letters] + ["aİb"]
    assert encoder.encode(pa.array(texts)).to_pylist() == encode_without_special_tokens(
        tokenizer, texts
    )


def test_full_cache_preserves_token_ids(both, monkeypatch):
    monkeypatch.setattr(encoding, "MEMORY_BYTES", 0)
    encoder, tokenizer = both
    texts = [" ".join(["the", *make_random_words(random.Random(1), 600)])]
    for _ in range(2):
        assert encoder.encode(
            pa.array(texts)
        ).to_pylist() == encode_without_special_tokens(tokenizer, texts)


def test_packs_sample_documents(spark, small):
    docs = sorted(spark.read.parquet(f"{small}/documents.parquet").collect())
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BY_WORD))
    encoded_docs = [
        np.array([*ids, 2], "<u4")
        for ids in encode_without_special_tokens(tokenizer, (doc.text for doc in docs))
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    assert sorted(jobs.pack_tokens(spark, small).drop("store").collect()) == [
        (doc.doc_id, start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, encoded_docs)
    ]


def test_edge_cases_round_trip_across_shards_with_three_bit_ids(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({"a": 0, "b": 1, "c": 2, "?": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tiny.json"))
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcd", k=length)) for length in [*range(60), 400_000]
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + texts, start=-5),
        (90, "a b"),
        (90, "a b"),
        (None, "c"),
    ]
    docs_df = documents(spark, rng.sample(rows, len(rows)))
    store = TokenStore(spark, f"{tmp_path}/ids")
    store.write(
        docs_df,
        str(tmp_path / "tiny.json"),
        4,
        ShardLayout(shard_bytes=200_000, block_ids=64),
    )

    encoded_docs = [
        [*ids, 4]
        for ids in encode_without_special_tokens(tokenizer, (text for _, text in rows))
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    assert store.documents().orderBy("start").collect() == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, encoded_docs)
    ]
    token_stream = np.concatenate(encoded_docs).tolist()
    for start, count in [(3, 1_500), (300_001, 5), (len(token_stream) - 2, 9), (7, 0)]:
        assert (
            store.read_ids(start, count).tolist() == token_stream[start : start + count]
        )

    blocks_df = spark.read.parquet(f"{store.path}/blocks")
    assert blocks_df.select("shard").distinct().count() == 5
    assert blocks_df.filter("length(payload) <> ceil(n_ids * 3 / 8)").isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(docs_df, str(tmp_path / "tiny.json"), 4)


def test_empty_input(spark):
    assert jobs.write_and_verify_tokens(documents(spark, [])).collect() == []
