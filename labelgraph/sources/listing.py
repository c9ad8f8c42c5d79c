"""Distributed recursive file listing.

Spark's built-in readers hold every file name on the driver, and skip empty files and names that
start with `.` or `_`. This module instead traverses directories breadth-first on the executors.
Each level is a DataFrame of directories, which tasks list to produce that level's files and the
next level's directories. Only counts are collected to the driver.

On a mounted file system, listing names is cheap, but each entry's size and modification time need a
stat call. For a large directory, a task therefore streams the names and stats only the first few
thousand. The rest are deferred to the next level, where they are distributed across all tasks.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import batched, islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    substr,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from labelgraph.operators.joins import union_tables
from labelgraph.runtime import materialize_measured
from labelgraph.schemas import INT, LONG, STRING, TIMESTAMP, struct
from labelgraph.sources import stored
from labelgraph.sources.access import can_reach, resolve_filesystem

BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
BYTES_PER_OPENING = 64 << 10
ENTRIES_PER_BATCH = 10_000
EXAMINED_PER_FOLDER = 20_000

# `length` is null for directories and for entries whose stat call was deferred.
ENTRY = struct(root=INT, path=STRING, length=LONG, modificationTime=TIMESTAMP)


class Listing(NamedTuple):
    """A DataFrame of files and their total size in bytes."""

    files: DataFrame
    n_bytes: int


def estimate_task_count(spark: SparkSession, n_pieces: int, n_bytes: int = 0) -> int:
    """Estimate the number of tasks for `n_pieces` work items that read `n_bytes` in total."""
    tasks_by_size = math.ceil((n_bytes + n_pieces * BYTES_PER_OPENING) / BYTES_PER_TASK)
    return max(
        min(n_pieces, max(tasks_by_size, spark.sparkContext.defaultParallelism)), 1
    )


def repartition_files(files: DataFrame) -> Listing:
    """Repartition files based on their count and total size. They must be readable by `path`."""
    n_files, n_bytes = files.agg(count("*"), coalesce(F.sum("length"), lit(0))).first()
    n_partitions = estimate_task_count(files.sparkSession, n_files, n_bytes)
    return Listing(files.drop("content").repartition(n_partitions), n_bytes)


def _is_symlink_cycle(file_system: FileSystem, location: str) -> bool:
    link = Path(location)
    is_symlink = isinstance(file_system, LocalFileSystem) and link.is_symlink()
    return is_symlink and any(map(link.samefile, link.parents))


def _list_children(
    file_system: FileSystem, location: str, n_examined: int
) -> Iterator[FileInfo]:
    """Yield a directory's children. Entries whose stat is deferred are reported as directories."""
    if not isinstance(file_system, LocalFileSystem):
        yield from file_system.get_file_info(FileSelector(location))
        return
    with os.scandir(location) as entries:
        paths = (entry.path for entry in entries)
        yield from map(file_system.get_file_info, islice(paths, n_examined))
        yield from (FileInfo(path, FileType.Directory) for path in paths)


def _entries(n_examined: int, is_given: bool, root: int, path: str) -> Iterator[dict]:
    """Yield one row per direct child of `path`, or a single row if `path` is a file."""
    file_system, location = resolve_filesystem(path)
    info = file_system.get_file_info(location)
    is_dir = info.type == FileType.Directory and not _is_symlink_cycle(
        file_system, location
    )
    if not (is_given or is_dir or info.is_file):
        return
    for entry in (
        [info] if info.is_file else _list_children(file_system, location, n_examined)
    ):
        if entry.type in (FileType.File, FileType.Directory):
            entry_path = (
                path if info.is_file else f"{path.rstrip('/')}/{entry.base_name}"
            )
            length = entry.size if entry.is_file else None
            yield {
                "root": root,
                "path": entry_path,
                "length": length,
                "modificationTime": entry.mtime,
            }


def _list_level(
    n_examined: int, is_given: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dir_rows = (row for batch in batches for row in batch.to_pylist())
    entries = (
        entry for row in dir_rows for entry in _entries(n_examined, is_given, **row)
    )
    for entry_batch in batched(entries, ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(entry_batch), to_arrow_schema(ENTRY))


def _walk(spark: SparkSession, roots: Sequence[str]) -> Listing:
    indexed_roots = posexplode(lit(list(roots))).alias("root", "path")
    frontier = spark.range(1, numPartitions=1).select(indexed_roots)
    n_dirs = len(roots)
    levels, n_files, n_bytes = [], 0, 0
    while n_dirs:
        list_level = partial(_list_level, EXAMINED_PER_FOLDER, not levels)
        entries = frontier.repartition(estimate_task_count(spark, n_dirs)).mapInArrow(
            list_level, ENTRY
        )
        stats = F.struct(count_if(isnull("length")), count("length"), F.sum("length"))
        level, (n_dirs, n_new_files, n_new_bytes) = materialize_measured(
            entries, "listing", stats
        )
        levels.append(level.where("length IS NOT NULL"))
        frontier = level.where("length IS NULL").select("root", "path")
        n_files = n_files + n_new_files
        n_bytes = n_bytes + (n_new_bytes or 0)
    return Listing(
        union_tables(levels).repartition(estimate_task_count(spark, n_files, n_bytes)),
        n_bytes,
    )


def _list_with_spark(spark: SparkSession, roots: Sequence[str]) -> Listing:
    files = union_tables(
        stored.visible_files(spark, root).withColumn("root", lit(index))
        for index, root in enumerate(roots)
    )
    return Listing(files, files.agg(F.sum("length")).first()[0] or 0)


class FileTree:
    """A recursive listing of the files at or under the given paths, including hidden and empty ones.

    For storage that only Spark's readers can access, the listing is limited to the files visible
    to Spark and includes their `content`. A nonexistent path raises an error. Symlinks are followed
    unless they are dangling or point to an ancestor directory.
    """

    def __init__(self, spark: SparkSession, paths: str | Sequence[str]):
        self.spark, paths = spark, [paths] if isinstance(paths, str) else paths
        self.roots = [stored.qualify_path(spark, path) for path in paths]

    @cached_property
    def listing(self) -> Listing:
        """The partitioned listing: `root, file_id, folder, file_name, received_at, path, length`.

        `root` is the index of the input path. `file_id` is a hash of that index and the relative
        path, so it is stable when other files are added or the root directory is moved.
        """
        list_files = _walk if all(map(can_reach, self.roots)) else _list_with_spark
        files, n_bytes = list_files(self.spark, self.roots)
        relative_path = substr("path", F.length(lit(self.roots)[col("root")]) + 1)
        files_with_ids = files.select(
            "root",
            xxhash64(relative_path, "root").alias("file_id"),
            regexp_extract("path", "(?s)^(.*)/", 1).alias("folder"),
            substring_index("path", "/", -1).alias("file_name"),
            col("modificationTime").alias("received_at"),
            *files.drop("root", "modificationTime").columns,
        )
        return Listing(files_with_ids, n_bytes)

    def stamp(self) -> tuple:
        """Refresh the listing and return a fingerprint that changes whenever a file changes."""
        vars(self).pop("listing", None)
        return stored.fingerprint_rows(
            self.listing.files.select("path", "length", "received_at")
        )
