"""Storage for a tokenised corpus as bit-packed blocks, ordered by document id.

A store is a directory with two Parquet tables, so Spark commits each file exactly once regardless
of the storage backend or task retries:

- ``blocks``: one file per shard and one row per block of whole documents. ``payload`` holds the
  token ids at the minimum bit width for the vocabulary, ``offset`` is the block's token offset in
  the shard, and ``ends`` holds the end offset in the block of each document in ``doc_ids``.
- ``shards``: the global token offset of each shard. Written last, it marks the store as complete.

A lookup by position finds the shard through ``shards``, the block through Parquet statistics on
``offset``, and the bit offset by multiplying by the bit width.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
)
from tokenizers import Tokenizer

from riskloom.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    iter_chunk_slices,
    mark_run_starts,
)
from riskloom.llm.bit_packing import pack, unpack, required_bit_width
from riskloom.llm.corpus import (
    BATCH_BYTES,
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    limit_arrow_batch_size,
)
from riskloom.llm.encoding import Encoder
from riskloom.operators.joins import broadcast_if_fits
from riskloom.operators.ordering import running_totals

_BLOCK_SCHEMA = (
    "offset long, n_ids long, doc_ids array<long>, ends array<long>, payload binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long"
# Bit-packed ids compress poorly, and small row groups keep random access fast.
_PARQUET_OPTIONS = {"compression": "none", "parquet.block.size": 8 * 2**20}


@dataclass(frozen=True)
class ShardLayout:
    """Target text bytes per shard and token ids per block. Neither affects the token ids."""

    shard_bytes: int = 192 * 2**20
    block_ids: int = 16_384


@dataclass(frozen=True)
class TokenStore:
    """Reader and writer for the token files at a ``path`` accessible to Spark."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        layout: ShardLayout = ShardLayout(),
    ) -> None:
        """Tokenise each full ``text``, append ``end_id`` and write the ids by ascending ``doc_id``.

        A null or blank text yields only ``end_id``, and invalid UTF-8 is replaced with U+FFFD.
        Every row is written: null document ids sort last, and ties are ordered by text hash. Other
        columns are ignored. Empty input yields a store with no tokens. Fails if a store already
        exists at the path.
        """
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        width = required_bit_width(
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        )
        broadcast_definition = self.spark.sparkContext.broadcast(definition)
        encode = partial(
            _pack_blocks, broadcast_definition, end_id, width, layout.block_ids
        )

        texts = select_keyed_texts(docs)
        n_shards = _shard_count(texts, layout)
        blocks = (
            texts.repartitionByRange(n_shards, *ROW_KEY_COLUMNS)
            .sortWithinPartitions(*ROW_KEY_COLUMNS)
            .select("doc_id", make_valid_utf8("text").alias("text"))
            .mapInArrow(encode, _BLOCK_SCHEMA)
            .withColumns(
                {"shard": spark_partition_id(), "stop": expr("offset + n_ids")}
            )
        )
        with limit_arrow_batch_size(self.spark):
            blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{self.path}/blocks")
        shard_sizes = (
            self._table("blocks").groupBy("shard").agg(F.max("stop").alias("size"))
        )
        shards = running_totals(
            shard_sizes, [], "shard", {"shard_stop": "size"}, n_shards
        )
        shards.selectExpr(
            "shard",
            "shard_stop - size AS shard_start",
            "shard_stop",
            f"{width} AS width",
        ).write.parquet(f"{self.path}/shards")

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

        ``ids`` is an array or, with ``as_bytes``, a binary value of little-endian unsigned 32-bit
        integers.
        """
        blocks = self._table("blocks").join(
            broadcast_if_fits(self._table("shards")), "shard"
        )
        start_expr = "shard_start + offset AS start"
        blocks_with_start = blocks.selectExpr(
            start_expr, "doc_ids", "ends", "width", "payload"
        )
        schema = f"{_DOCUMENT_SCHEMA}, ids {'binary' if as_bytes else 'array<int>'}"
        return blocks_with_start.mapInArrow(
            partial(_unpack_documents, as_bytes), schema
        )

    def read_ids(self, start: int, count: int) -> np.ndarray:
        """Return up to ``count`` token ids from offset ``start``, reading only their blocks."""
        chunks, stop = [np.empty(0, "<u4")], start + count
        shards = self._table("shards").filter(
            f"shard_stop > {start} AND shard_start < {stop}"
        )
        for shard in sorted(shards.collect()):
            local_start = start - shard.shard_start
            local_stop = stop - shard.shard_start
            predicate = f"shard = {shard.shard} AND stop > {local_start} AND offset < {local_stop}"
            blocks = (
                self._table("blocks")
                .filter(predicate)
                .select("offset", "n_ids", "payload")
            )
            for offset, n_ids, payload in sorted(blocks.collect()):
                low = max(local_start - offset, 0)
                high = min(local_stop - offset, n_ids)
                chunks.append(unpack(payload, shard.width, low, high - low))
        return np.concatenate(chunks)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


def _shard_count(texts: DataFrame, layout: ShardLayout) -> int:
    """Choose the shard count by target size, raised up to one per core if each gets a batch."""
    text_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(text_bytes / layout.shard_bytes),
        min(n_cores, text_bytes // BATCH_BYTES),
    )


def _pack_blocks(
    definition: Broadcast,
    end_id: int,
    width: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder, n_written = Encoder(definition.value), 0
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], 2 * BATCH_BYTES)
    ):
        encoded = encoder.encode(docs["text"])
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        doc_offsets = counts_to_offsets(encoded.value_lengths().to_numpy() + 1)
        first_doc_indices = np.append(
            np.flatnonzero(mark_run_starts(doc_offsets[:-1] // block_ids)), len(docs)
        )
        block_offsets = doc_offsets[first_doc_indices]
        blocks = {
            "offset": n_written + block_offsets[:-1],
            "n_ids": np.diff(block_offsets),
            "doc_ids": to_list_array(docs["doc_id"], first_doc_indices),
            "ends": to_list_array(
                doc_offsets[1:]
                - block_offsets[offsets_to_parent_indices(first_doc_indices)],
                first_doc_indices,
            ),
            "payload": [
                pack(ids[start:stop], width) for start, stop in pairwise(block_offsets)
            ],
        }
        yield pa.record_batch(blocks)
        n_written += len(ids)
        pa.default_memory_pool().release_unused()


def _unpack_documents(
    as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for blocks in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["payload"])
    ):
        rows = blocks.drop_columns("doc_ids").to_pylist()
        ids = np.concatenate(
            [unpack(r["payload"], r["width"], 0, r["ends"][-1]) for r in rows]
        )
        token_counts = np.concatenate([np.diff(row["ends"], prepend=0) for row in rows])
        stops = np.concatenate([np.add(row["ends"], row["start"]) for row in rows])
        offsets = counts_to_offsets(token_counts)
        if as_bytes:
            ids_by_doc = [
                ids[start:stop].tobytes() for start, stop in pairwise(offsets)
            ]
        else:
            ids_by_doc = to_list_array(ids.astype(np.int32), offsets)
        documents = {
            "doc_id": blocks["doc_ids"].flatten(),
            "start": stops - token_counts,
        }
        yield pa.record_batch(documents | {"n_tokens": token_counts, "ids": ids_by_doc})
