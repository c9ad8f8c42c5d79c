"""Exact, adaptively refined histogram of row counts and byte sizes over a sort key.

Each pass aggregates rows between candidate bin boundaries (probes) across all partitions, reading
only keys and sizes. The full rows are shuffled once, after the boundaries are final.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    when,
)

from labelgraph.llm.frames import literal_array, pack_row
from labelgraph.runtime import materialize

# A task sorts one range at a time. The target size is raised only to limit the number of ranges.
RANGE_BYTES = 4 << 20
MAX_RANGES = 1 << 16
MAX_TIED_RANGES = 8
PROBES_PER_CELL = 32
MIN_LONG = -(2**63)


class HistogramBin(NamedTuple):
    """Minimum key, maximum key, row count and byte size of the rows between two boundaries."""

    low: str
    high: str
    rows: int
    size: int

    def probes(self, n_bins: int) -> list[str]:
        """Return evenly spaced keys from `low` that split this bin into at most `n_bins` bins."""
        low, high = int(self.low, 16), int(self.high, 16)
        offsets = {-((low - high) * i // n_bins) for i in range(n_bins)}
        return [f"{low + offset:0{len(self.low)}X}" for offset in sorted(offsets)]


def sort_key(columns: Sequence[Column]) -> Column:
    """Encode integer columns as one order-preserving hexadecimal key, with nulls first."""
    signed = (coalesce(column.cast("long"), lit(MIN_LONG)) for column in columns)
    return concat(*(lpad(F.hex(c.bitwiseXOR(MIN_LONG)), 16, "0") for c in signed))


def search_sorted(value: Column, bounds: Sequence, element_type: str) -> Column:
    """Binary search the sorted `bounds` for the index of the last element <= `value`."""
    array = literal_array(bounds, element_type)
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(position: Column, step: Column) -> Column:
        return when(get(array, position + step) <= value, position + step).otherwise(
            position
        )

    return aggregate(literal_array(steps, "int"), lit(0), advance)


class KeyHistogram:
    """Histogram of rows ordered by integer `keys`, with its bins stored in `cells`.

    Null or negative sizes count as 0. The input is read twice, so it must be deterministic.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[Column],
        size: Column,
        range_bytes: int = RANGE_BYTES,
    ):
        size = greatest(size.cast("long"), lit(0))
        self._rows = rows.select(
            pack_row(), sort_key(keys).alias("key"), size.alias("size")
        )
        self._keys = materialize(self._rows.drop("row"), "sort-keys")
        self.cells = self._count([""])
        self.total = sum(bin_.size for bin_ in self.cells)
        self.range_bytes = max(range_bytes, self.total // MAX_RANGES)

    def _count(self, bounds: list[str]) -> list[HistogramBin]:
        binned_df = self._keys.withColumn(
            "cell", search_sorted(col("key"), bounds, "string")
        )
        bins_df = binned_df.groupBy("cell").agg(
            F.min("key"), F.max("key"), count("*"), F.sum("size")
        )
        return sorted(HistogramBin(*row) for row in bins_df.drop("cell").collect())

    def rows_below(self) -> list[int]:
        """Return the cumulative row count before each bin, followed by the total."""
        return [0, *accumulate(bin_.rows for bin_ in self.cells)]

    def bytes_below(self) -> list[int]:
        """Return the cumulative byte size before each bin, followed by the total."""
        return [0, *accumulate(bin_.size for bin_ in self.cells)]

    def refine(self, get_bins_to_split: Callable[[], Collection[int]] = tuple) -> None:
        """Split bins until none exceeds `range_bytes` or has its index in `get_bins_to_split()`.

        A bin with a single key is split only if its rows would fill over `MAX_TIED_RANGES` ranges.
        """
        while True:
            to_split, bounds = set(get_bins_to_split()), []
            for i, bin_ in enumerate(self.cells):
                n_bins = (
                    4 * bin_.size // self.range_bytes
                    if bin_.size > self.range_bytes
                    else 1
                )
                bounds += bin_.probes(
                    max(n_bins, PROBES_PER_CELL) if i in to_split else n_bins
                )
            if len(bounds) == len(self.cells):
                max_tied_bytes = max(
                    (bin_.size for bin_ in self.cells if bin_.rows > 1), default=0
                )
                if max_tied_bytes <= MAX_TIED_RANGES * self.range_bytes:
                    return
                self._break_ties()
            self.cells = self._count(bounds)

    def _break_ties(self) -> None:
        """Append a unique row ID to each key, materializing the rows to keep the IDs stable."""
        key = concat("key", sort_key([monotonically_increasing_id()]))
        self._rows = materialize(self._rows.withColumn("key", key), "numbered")
        self._keys = self._rows.drop("row")

    def exchange(self) -> DataFrame:
        """Shuffle the rows into ranges of adjacent bins, each sorted by key within one task.

        Returns the columns `row` (the input row as a struct), `range`, `rank` (zero-based across
        all rows) and `offset` (the row's byte offset within its range).
        """
        bounds, first_ranks, current_bytes = [""], [0], 0
        for bin_, rank in zip(self.cells, self.rows_below()):
            if current_bytes and current_bytes + bin_.size > self.range_bytes:
                bounds.append(bin_.low)
                first_ranks.append(rank)
                current_bytes = 0
            current_bytes += bin_.size
        running_window = (
            Window.partitionBy("range")
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        first_rank = literal_array(first_ranks, "long")[col("range")]
        return self._rows.withColumn(
            "range", search_sorted(col("key"), bounds, "string")
        ).select(
            "row",
            "range",
            (first_rank + count("*").over(running_window) - 1).alias("rank"),
            (F.sum("size").over(running_window) - col("size")).alias("offset"),
        )
