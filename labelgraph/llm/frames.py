"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    split,
    struct,
    translate,
    xxhash64,
)

from labelgraph.llm.arrays import BLOCK_BYTES
from labelgraph.operators.joins import attach
from labelgraph.runtime import materialize_measured

MAX_BROADCAST_KEYS = 500_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array with a small plan at any length. Values must not contain commas."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def is_in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check whether the `doc_id` string hashes (CRC-32) to `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the `row` struct and append `extra_cols`, which replace fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in fields), *extra_cols)


def row_key() -> Column:
    """Build a key from `doc_id` and a `text` hash to distinguish null or duplicate ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("row_key")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size to fit one block, unless already set, and return `df`.

    Spark defaults to tens of megabytes per batch, and the JVM and Python each hold several copies.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BLOCK_BYTES * 15 // 16)
    return df


def materialize_keys(keys: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize and count a narrow key table, adding a broadcast hint if it is small enough."""
    materialized, count = materialize_measured(keys, label, F.count("*"))
    return (
        broadcast(materialized) if count <= MAX_BROADCAST_KEYS else materialized
    ), count


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose `row_key` appears in `rejected`, preserving all columns."""
    rejected_keys, _ = materialize_keys(rejected.select("row_key"), "rejected")
    keyed_docs = docs.select(pack_row(), row_key())
    return attach(keyed_docs, rejected_keys, ["row_key"], "left_anti").select("row.*")
