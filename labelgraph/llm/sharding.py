"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), without Python tasks.

The ideal splitters divide the total bytes evenly. Probes around each are refined until one is
within the tolerance, and only then are the rows shuffled. Each range of a shard is sorted by its
own task, so a few large shards get the same parallelism as many small ones.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from labelgraph.llm.frames import literal_array, unpack_row
from labelgraph.llm.histogram import RANGE_BYTES, KeyHistogram, search_sorted
from labelgraph.sources.stored import write_table

ID_BYTES = 8


class Splitter(NamedTuple):
    """An ideal splitter's histogram cell, nearest boundary, and distance to it in bytes."""

    cell: int
    boundary: int
    error: float


def _find_splitters(histogram: KeyHistogram, shards: int) -> list[Splitter]:
    bytes_below = histogram.bytes_below()
    splitters = []
    for shard in range(1, shards):
        target_bytes = histogram.total * shard / shards
        cell = bisect_right(bytes_below, target_bytes) - 1
        boundaries = range(cell, min(cell + 2, len(bytes_below)))
        error, boundary = min(
            (abs(bytes_below[i] - target_bytes), i) for i in boundaries
        )
        splitters.append(Splitter(cell, boundary, error))
    return splitters


def _compute_shard_offsets(
    histogram: KeyHistogram, shards: int, tolerance: float
) -> list[int]:
    """Refine the splitters and return each shard's starting row offset."""
    max_error = tolerance * histogram.total / shards
    histogram.refine(
        lambda: [
            s.cell for s in _find_splitters(histogram, shards) if s.error > max_error
        ]
    )
    rows_below, offsets = histogram.rows_below(), [0]
    for cell, boundary, error in _find_splitters(histogram, shards):
        # A splitter still out of tolerance is in a single-key cell, so split it by row count.
        tied_cell = histogram.cells[cell] if error > max_error else None
        adjustment = round(error * tied_cell.rows / tied_cell.size) if tied_cell else 0
        offsets.append(
            rows_below[boundary] + (adjustment if boundary == cell else -adjustment)
        )
    return sorted(offsets)


def histogram_sort(
    rows: DataFrame,
    keys: Sequence[Column],
    size: Column,
    shards: int,
    tolerance: float = 0.001,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Add `shard` and `slot` (the gapless position within the shard), ordered by integer `keys`.

    Each splitter is off by at most `tolerance` times the shard size or half a row, whichever is
    larger. Null keys sort first. Rows with equal keys, such as duplicates, get consecutive
    positions and may span shards. Small inputs leave some shards empty, and an empty input leaves
    all of them empty. Existing `shard` and `slot` columns are replaced.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    histogram = KeyHistogram(rows, keys, size, range_bytes)
    shard_offsets = _compute_shard_offsets(histogram, shards, tolerance)
    sharded = histogram.exchange().withColumn(
        "shard", search_sorted(col("rank"), shard_offsets, "long")
    )
    slot = col("rank") - literal_array(shard_offsets, "long")[col("shard")]
    return unpack_row(sharded.withColumn("slot", slot), "shard", "slot")


def document_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus the size of an id."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ID_BYTES


def shard_documents(docs: DataFrame, shards: int, **options) -> DataFrame:
    """Shard documents with `histogram_sort`, ordering by text hash to mix sources evenly.

    Identical texts are adjacent and ordered by `doc_id`. They are split only when needed for
    balance, so a duplicate group of any size causes neither shard nor task skew.
    """
    keys = [xxhash64("text"), col("doc_id")]
    return histogram_sort(docs, keys, document_size(), shards, **options)


def write_shards(sharded: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write rows partitioned by `shard`, with each file sorted by `slot`."""
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    return write_table(sorted_df, path, partition_by=["shard"], codec=codec)
