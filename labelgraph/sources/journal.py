"""Journals that persist records to shared storage one at a time, so they survive task failures.

Spark discards the output of a failed task, so work that must not be repeated on retry is also
recorded in a journal: one directory per partition, with separate JSON Lines files per task attempt.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import suppress

from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labelgraph.sources.access import resolve_filesystem

# Filesystems where flushed data is visible to other readers before the file is closed.
SHOWS_OPEN_FILES = ("local", "hdfs")
# Status records are padded to a fixed length, so concurrent attempts leave one complete record.
NOTICE_BYTES = 256


def _read_complete_records(store: FileSystem, folder: str) -> Iterator[dict]:
    for entry in store.get_file_info(FileSelector(folder)):
        with store.open_input_stream(entry.path) as file:
            *lines, _partial_line = file.read().split(b"\n")
        yield from map(json.loads, lines)


class TaskJournal:
    """The journal for the current task's partition. Appends are thread-safe."""

    def __init__(self, folder: str):
        self._store, self._folder = resolve_filesystem(
            f"{folder}/{TaskContext.get().partitionId()}"
        )
        self._store.create_dir(self._folder)
        self._file, self._lock = None, threading.Lock()

    def earlier(self) -> Iterator[dict]:
        """Read the records written by previous task attempts, skipping truncated lines."""
        return _read_complete_records(self._store, self._folder)

    def add(self, record: dict) -> None:
        """Append a record, blocking until it is flushed. Object stores use one file per record."""
        line = json.dumps(record, default=str).encode() + b"\n"
        with self._lock:
            if self._file is None or self._file.closed:
                self._file = self._store.open_output_stream(
                    f"{self._folder}/{uuid.uuid4()}.jsonl"
                )
            self._file.write(line)
            self._file.flush()
            if self._store.type_name not in SHOWS_OPEN_FILES:
                self._file.close()

    def close(self) -> None:
        """Close this attempt's journal file."""
        if self._file is not None:
            self._file.close()


class PartitionStatusStore:
    """Stores each partition's latest status in a directory shared by running and future tasks.

    Statuses are advisory: an I/O error while reading or writing one does not fail the task.
    """

    def __init__(self, folder: str):
        self._store, self._folder = resolve_filesystem(folder)
        self._store.create_dir(self._folder)
        self._own = f"{self._folder}/{TaskContext.get().partitionId()}.json"

    def post(self, status: dict) -> None:
        """Overwrite this partition's status."""
        with suppress(OSError), self._store.open_output_stream(self._own) as file:
            file.write(json.dumps(status).encode().ljust(NOTICE_BYTES) + b"\n")

    def read(self) -> Iterator[dict]:
        """Yield the latest status of each partition."""
        with suppress(OSError):
            yield from _read_complete_records(self._store, self._folder)


def read_journal(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the records from all partitions and task attempts, dropping malformed lines."""
    return spark.read.schema(schema).json(
        folder, mode="DROPMALFORMED", recursiveFileLookup=True
    )
