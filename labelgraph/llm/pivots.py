"""Link all 64-bit fingerprints within a Hamming radius using pivot distance tables.

Each row of the table holds one fingerprint's distances to many reference fingerprints (pivots).
By the triangle inequality, the rows of two linked fingerprints differ by at most the radius in
every entry. Pairs that violate this bound are pruned, and only the rest are compared bitwise.

The table also partitions the search. Pivots form `radius + 1` families, each varying in a disjoint
subset of the bits. Two linked fingerprints match on at least one subset, so their distances to that
family differ by a constant. Rows with the same relative distances to a family therefore form a
cell, and cells are searched independently. Oversized cells are split recursively, using new pivots
over the bits in which their pairs may still differ, so that no task receives a large cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col

from labelgraph.llm import arrays
from labelgraph.llm.components import union_find
from labelgraph.llm.frames import materialize_keys
from labelgraph.operators.joins import attach, union_tables
from labelgraph.runtime import materialize

BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
ALL_BITS_MASK = np.bitwise_or.reduce(BIT_MASKS)
# Each cell covers the pairs of its fingerprints that differ only within its `open_bits` mask.
CELL_ASSIGNMENT_SCHEMA = "cell long, open_bits long, fingerprint long"


@dataclass(frozen=True)
class PivotSearchConfig:
    """Settings for linking fingerprints whose Hamming distance is at most `radius`.

    The other settings affect only performance: `family_size` is the number of pivots per family,
    and `cell_size` is the fingerprint count above which a cell is split.
    """

    radius: int = 3
    family_size: int = 8
    cell_size: int = 1024

    def __post_init__(self):
        if (
            not 0 <= self.radius < len(BIT_MASKS)
            or self.family_size < 2
            or self.cell_size < 1
        ):
            raise ValueError(f"cannot search with {self}")

    def shares(self, open_bits: np.uint64) -> np.ndarray:
        """Distribute `open_bits` round-robin into one mask per family."""
        bits = BIT_MASKS[BIT_MASKS & open_bits != 0]
        n_families = self.radius + 1
        return np.array(
            [bits[family::n_families].sum() for family in range(n_families)]
        )

    def table(
        self, fingerprints: np.ndarray, open_bits: np.uint64 = ALL_BITS_MASK
    ) -> np.ndarray:
        """Return the Hamming distances to the pivots, indexed by family, pivot and fingerprint."""
        family_masks = self.shares(open_bits)
        variations = np.stack(
            [arrays.draw(family_masks, n + 1) for n in range(self.family_size)]
        )
        pivots = (arrays.draw(family_masks, 0) ^ (variations & family_masks)).T
        return np.bitwise_count(pivots[:, :, None] ^ fingerprints).view(np.int8)


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _split_cells(
    search: PivotSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reassign each row to one child cell per family, keyed by its relative pivot distances."""
    for batch in batches:
        all_cells, all_open_bits, all_fingerprints = map(_to_uint64, batch.columns)
        for open_bits in np.unique(all_open_bits):
            row_mask = all_open_bits == open_bits
            fingerprints = all_fingerprints[row_mask]
            family_masks = search.shares(open_bits)
            for family_mask, distances in zip(
                family_masks, search.table(fingerprints, open_bits)
            ):
                cells = arrays.mix(all_cells[row_mask] ^ family_mask)
                for delta in distances[1:] - distances[0]:
                    cells = arrays.mix(cells + delta.view(np.uint8))
                assignments = np.stack(
                    [cells, np.full_like(cells, open_bits ^ family_mask), fingerprints]
                )
                yield pa.record_batch(
                    list(assignments.view(np.int64)), names=batch.column_names
                )


def assign_to_cells(
    fingerprints: DataFrame, search: PivotSearchConfig = PivotSearchConfig()
) -> DataFrame:
    """Return one row per distinct `fingerprint` and its `cell`. Every linked pair shares a cell."""
    pending = fingerprints.selectExpr("0L AS cell", "-1L AS open_bits", "fingerprint")
    finalized = []
    while True:
        assignments = materialize(
            pending.mapInArrow(partial(_split_cells, search), CELL_ASSIGNMENT_SCHEMA),
            "seats",
        )
        cell_sizes = (
            assignments.filter(bit_count("open_bits") > search.radius)
            .groupBy("cell")
            .count()
        )
        oversized_cells = cell_sizes.filter(col("count") > search.cell_size).select(
            "cell"
        )
        oversized_keys, n_oversized = materialize_keys(oversized_cells, "crowded-cells")
        if n_oversized == 0:
            return union_tables([*finalized, assignments]).select("cell", "fingerprint")
        finalized.append(attach(assignments, oversized_keys, ["cell"], "left_anti"))
        pending = attach(assignments, oversized_keys, ["cell"], "left_semi").hint(
            "rebalance"
        )


def iter_candidate_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, search: PivotSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of same-cell pairs whose distances to every pivot differ by at most the radius.

    Rows are sorted by distance to the first pivot, so the pairs it prunes are never generated.
    """
    table = search.table(fingerprints).reshape(-1, len(fingerprints))
    sort_keys = np.unique(cells, return_inverse=True)[1] * 256 + table[0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    table = table[1:].take(order, axis=1)
    fingerprints = fingerprints[order]
    window_starts = np.arange(len(sort_keys)) + 1
    n_candidates = (
        sort_keys.searchsorted(sort_keys + search.radius, side="right") - window_starts
    )
    for a, b in arrays.iter_member_chunks(window_starts, n_candidates):
        for distances in table:
            within_bound = np.flatnonzero(
                np.abs(distances[a] - distances[b]) <= search.radius
            )
            a, b = a[within_bound], b[within_bound]
        yield fingerprints[a], fingerprints[b]


def _iter_complete_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch assignments that are sorted by cell so that no cell is split across arrays."""
    buffer = np.zeros((2, 0), np.uint64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, list(map(_to_uint64, batch.columns))])
        complete, buffer = np.hsplit(buffer, arrays.run_starts(buffer[0])[-1:])
        if complete.size:
            yield complete
    if buffer.size:
        yield buffer


def _link_fingerprints(
    search: PivotSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints in _iter_complete_cells(batches):
        for a, b in iter_candidate_pairs(cells, fingerprints, search):
            within_radius = np.bitwise_count(a ^ b) <= search.radius
            forest = union_find(
                a[within_radius].view(np.int64), b[within_radius].view(np.int64)
            )
            yield pa.record_batch(forest, names=["a", "b"])


def find_links_within_radius(
    fingerprints: DataFrame, search: PivotSearchConfig = PivotSearchConfig()
) -> DataFrame:
    """Return links `a, b` that span the connected components of the Hamming radius graph.

    Nodes are distinct fingerprints. Each task returns only a spanning forest of its verified pairs.
    """
    by_cell = (
        assign_to_cells(fingerprints, search)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return by_cell.mapInArrow(partial(_link_fingerprints, search), "a long, b long")
