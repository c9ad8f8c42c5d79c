"""Incremental tables with idempotent batch writes.

Each batch is a numbered directory under `parts`, tagged with the batch name. Writers skip batches
that are already committed and readers ignore partial writes, so replaying batches after a restart
neither loses nor duplicates rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from labelgraph.operators.joins import union_tables
from labelgraph.sources.stored import (
    Version,
    finished_versions,
    is_finished,
    list_versions,
    write_table,
)

# A compacted part's tag records the first part number it supersedes and its compaction level.
COMPACTED_PART_PATTERN = re.compile(r"from-(\d+)-level-(\d+)")


def _read(
    spark: SparkSession,
    parts: Sequence[Version],
    schema: StructType | str,
    nested: bool = False,
) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema).filter(lit(False))
    if nested:
        # Spark's partition discovery only works under a single root directory.
        return union_tables(
            spark.read.schema(schema).parquet(part.folder) for part in parts
        )
    return spark.read.schema(schema).parquet(*(part.folder for part in parts))


def find_batch(spark: SparkSession, path: str, batch_id: str | int) -> Version | None:
    """Return the committed batch with this ID from the table at `path`, or None."""
    parts = (
        part
        for part in list_versions(spark, f"{path}/parts")
        if part.tag == f"batch-{batch_id}"
    )
    return next((part for part in parts if is_finished(spark, part)), None)


def append_batch(
    df: DataFrame,
    path: str,
    batch_id: str | int | None = None,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Append a batch at `path` unless `batch_id` is already committed, and return it as stored."""
    spark = df.sparkSession
    tag = "" if batch_id is None else f"batch-{batch_id}"
    if tag and (part := find_batch(spark, path, batch_id)):
        return _read(spark, [part], df.schema)
    return write_table(df, f"{path}/parts", tag, partition_by, codec)


def get_latest_batch(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed batch in the table at `path`, or None."""
    return next(finished_versions(spark, f"{path}/parts"), None)


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all rows that `append_batch` has committed to the table at `path`."""
    return _read(spark, list(finished_versions(spark, f"{path}/parts")), schema)


@dataclass(frozen=True)
class MergeRules:
    """Rules for merging rows with the same key: one aggregate per non-key column of `schema`.

    Aggregates must be commutative and associative, like `min`, `max` and `sum`, so that the result
    does not depend on arrival order or batch boundaries.

    Each part is partitioned by the keys in `partition_by`, which enables partition pruning.
    """

    schema: str
    keys: Sequence[str]
    aggregates: Mapping[str, Callable[[str], Column]]
    partition_by: Sequence[str] = ()

    def combine(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate to one row per combination of `keys` and any `extra_keys`."""
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in self.aggregates.items()
        ]
        return df.groupBy(*self.keys, *extra_keys).agg(*agg_exprs)


def _get_start_and_level(part: Version) -> tuple[int, int]:
    """Return the first part number that this part covers, and its compaction level."""
    match = COMPACTED_PART_PATTERN.fullmatch(part.tag)
    return (int(match[1]), int(match[2])) if match else (part.number, 0)


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table that supports upserts.

    A merge writes only the incoming batch, aggregated to one row per key, and readers combine the
    parts. Every `fan_in` parts at one level are compacted into a single part at the next. This
    avoids a full table rewrite per merge and keeps the number of parts to read logarithmic in the
    number of batches.
    """

    spark: SparkSession
    path: str
    rules: MergeRules
    fan_in: int = 16

    def merge(self, df: DataFrame, batch_id: str | int) -> DataFrame:
        """Upsert a batch and return it as stored. Idempotent for a given `batch_id`."""
        return self.merge_combined(self.rules.combine(df), batch_id)

    def merge_combined(self, df: DataFrame, batch_id: str | int) -> DataFrame:
        """Like `merge`, for a batch that the rules have already aggregated to one row per key."""
        stored_df = append_batch(
            self._clustered(df), self.path, batch_id, self.rules.partition_by
        )
        self._compact()
        return stored_df

    def read(self) -> DataFrame:
        """Read the current state of the table, with one row per key."""
        parts = self._live_parts()
        df = self._rows(parts)
        return self.rules.combine(df) if len(parts) > 1 else df

    def read_uncombined(self) -> DataFrame:
        """Read all live parts unmerged, avoiding a shuffle. A key has at most one row per part."""
        return self._rows(self._live_parts())

    def _rows(self, parts: Sequence[Version]) -> DataFrame:
        return _read(
            self.spark, parts, self.rules.schema, nested=bool(self.rules.partition_by)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        return (
            df.hint("rebalance", *self.rules.partition_by)
            if self.rules.partition_by
            else df
        )

    def _live_parts(self) -> list[Version]:
        parts = []
        for part in list_versions(self.spark, f"{self.path}/parts"):
            is_superseded = parts and part.number >= _get_start_and_level(parts[-1])[0]
            if not is_superseded and is_finished(self.spark, part):
                parts.append(part)
        return parts

    def _compact(self) -> None:
        while len(latest_parts := self._live_parts()[: self.fan_in]) == self.fan_in:
            start_number, level = _get_start_and_level(latest_parts[-1])
            if level > _get_start_and_level(latest_parts[0])[1]:
                return
            compacted_df = self._clustered(self.rules.combine(self._rows(latest_parts)))
            tag = f"from-{start_number}-level-{level + 1}"
            write_table(
                compacted_df, f"{self.path}/parts", tag, self.rules.partition_by
            )
