"""Convert documents into training data: packed sequences, shuffled into equal-sized shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    col,
    count,
    lit,
    octet_length,
    shiftright,
    xxhash64,
)

from labelgraph.llm import arrays
from labelgraph.llm.packing import TOKEN_ID_DTYPE, PackingConfig, pack_documents
from labelgraph.llm.sharding import histogram_sort
from labelgraph.runtime import materialize

SEQUENCE_SCHEMA = "sequence_id long, lengths array<long>, ids binary"
# Each task pads 2**BLOCK_BITS consecutive sequences at a time.
BLOCK_BITS = 8
# Token ids rarely repeat in runs, so they only compress well with entropy coding.
CODEC = "zstd"


def _build_padded_sequences(
    chunks: pa.Table, seq_length: int, pad_id: int
) -> pa.RecordBatch:
    lengths = chunks["length"].to_numpy()
    seq_starts = np.flatnonzero(chunks["offset"].to_numpy() == 0)
    is_token = np.arange(seq_length) < np.add.reduceat(lengths, seq_starts)[:, None]
    ids = np.full(is_token.shape, pad_id, TOKEN_ID_DTYPE)
    ids[is_token] = np.frombuffer(b"".join(chunks["ids"].to_pylist()), TOKEN_ID_DTYPE)
    columns = {
        "sequence_id": chunks["sequence_id"].to_numpy()[seq_starts],
        "lengths": arrays.lists(lengths, np.append(seq_starts, len(lengths))),
        "ids": arrays.binary_slices(
            ids.ravel(), seq_length * np.arange(len(seq_starts) + 1)
        ),
    }
    return pa.record_batch(columns)


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    config: PackingConfig = PackingConfig(),
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into padded sequences without shuffling any tokens.

    Equivalent to `pack_documents` followed by `assemble_sequences`, but chunks are concatenated in
    the task that produced them, where they are still in order. Null, empty, long and duplicate
    texts, extra columns and empty input are handled as in `pack_documents`.
    """
    seq_length = config.window

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_padded_sequences(block, seq_length, pad_id)
            for block in arrays.iter_consecutive_groups(batches, "block")
        )

    block = shiftright("sequence_id", BLOCK_BITS).alias("block")
    return (
        pack_documents(docs, tokenizer, config)
        .select("*", block)
        .mapInArrow(pad_batches, SEQUENCE_SCHEMA)
    )


def shard_sequences(sequences: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign a `shard` and `slot` to each padded sequence, in an order determined by `seed`.

    Shard sizes differ by at most one sequence, so data-parallel workers finish an epoch together.
    The order does not depend on partitioning, and hash ties go to the smaller `sequence_id`.
    Existing columns with the added names are replaced. Some shards stay empty if there are too
    few sequences, and empty input returns an empty DataFrame.
    """
    sort_keys = [xxhash64("sequence_id", lit(seed)), col("sequence_id")]
    materialized = materialize(sequences, "sequences", codec=CODEC)
    return histogram_sort(
        materialized, sort_keys, octet_length("ids"), shards, tolerance=0
    )


def manifest(sequences: DataFrame) -> DataFrame:
    """Compute `n_sequences`, `n_tokens`, `n_padding` and a `checksum` per non-empty `shard`.

    The checksum covers each sequence's ids and slot, so it detects data loss and reordering.
    """
    n_tokens = aggregate("lengths", lit(0).cast("long"), lambda acc, x: acc + x)
    padded_length = (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return sequences.groupBy("shard").agg(
        count("*").alias("n_sequences"),
        F.sum(n_tokens).alias("n_tokens"),
        F.sum(padded_length - n_tokens).alias("n_padding"),
        bit_xor(xxhash64("slot", "ids")).alias("checksum"),
    )
