"""Deterministic slicing and sampling, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, shiftrightunsigned, xxhash64

from labelgraph.operators.ordering import number_rows


def slice_rows(df: DataFrame, key: str, size: int, offset: int = 0) -> DataFrame:
    """Return `size` rows starting at `offset` in unique `key` order, with their `row_index`.

    Only the keys are sorted, in parallel, so this scales to any size and offset.
    """
    if min(size, offset) < 0:
        raise ValueError("size and offset cannot be negative")
    indexed_keys = number_rows(df.select(key), [key], "row_index")
    return indexed_keys.filter(
        col("row_index").between(offset, offset + size - 1)
    ).join(df, key)


def sample_exact(
    df: DataFrame, key: str, size: int = 100, seed: int = 42, replace: bool = False
) -> DataFrame:
    """Uniformly sample exactly `size` rows, determined by the seed and the unique `key` values.

    With `replace`, a `draw` column distinguishes repeated rows. Otherwise, return the rows with
    the smallest seeded hashes, and raise ValueError if there are too few rows.
    """
    if replace:
        return _sample_with_replacement(df, key, size, seed)
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    # A histogram of hash bit lengths gives a cutoff for the smallest hashes. The top-k then
    # collects about twice the sample size, rather than a full sample from every task.
    bit_length = length(F.bin(key_hash))
    n_rows = 0
    for n_bits, count in sorted(df.groupBy(bit_length).count().collect()):
        n_rows += count
        if n_rows >= size:
            return df.filter(bit_length <= n_bits).orderBy(key_hash, key).limit(size)
    raise ValueError(f"cannot draw {size} different rows from {n_rows}")


def _sample_with_replacement(
    df: DataFrame, key: str, size: int, seed: int
) -> DataFrame:
    indexed_keys = number_rows(df.select(key), [key], "_index")
    n_rows = indexed_keys.count()
    if n_rows == 0:
        raise ValueError("cannot draw from no rows")
    index = pmod(xxhash64(lit(seed), "draw"), n_rows)
    draws = df.sparkSession.range(size).toDF("draw").withColumn("_index", index)
    return df.join(draws.join(indexed_keys, "_index").drop("_index"), key)
