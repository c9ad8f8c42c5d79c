"""Versioned tables with atomic overwrites.

Each write goes to a new numbered subdirectory and is committed once Spark writes its success
marker. Readers use the latest committed version, so an interrupted write leaves the previous version
readable and a table can be overwritten by a query that reads from it. Nothing is ever deleted:
`superseded_folders` lists what a retention job may remove. Only one writer per table is supported
at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from labelgraph.functions import column_named
from labelgraph.runtime import side_by_side

FINISHED_MARKER = "_SUCCESS"
VERSION_NAME = re.compile(r"v(\d+)(?:-([\w.-]+))?")


class MissingTableError(LookupError):
    """Raised when a required table has no committed version."""


class Version(NamedTuple):
    """One version of a table. `tag` is an optional writer-supplied label for its contents."""

    number: int
    tag: str
    folder: str


def hadoop_location(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`. Supports any storage Spark can read."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, location = hadoop_location(spark, path)
    return file_system.exists(location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, location = hadoop_location(spark, path)
    return file_system.makeQualified(location).toString()


def to_exact_glob(path: str) -> str:
    """Return a glob matching only `path`. Streaming sources accept a single file only as a glob."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/{{{name}}}"


def visible_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `path, modificationTime, length, content` for files visible to Spark under `path`."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def fingerprint_rows(rows: DataFrame) -> tuple:
    """Return the count and combined hash of `rows`, which must be distinct (e.g. a file listing)."""
    return tuple(rows.agg(count("*"), bit_xor(xxhash64(*rows.columns))).first())


def stamp(spark: SparkSession, path: str) -> tuple | None:
    """Return a fingerprint that changes when any of the table's files is added, removed or modified."""
    file_system, location = hadoop_location(spark, path)
    if not file_system.exists(location):
        return None
    file_status = file_system.getFileStatus(location)
    if file_status.isDirectory():
        return fingerprint_rows(visible_files(spark, path).drop("content"))
    return (
        file_status.getPath().toString(),
        file_status.getLen(),
        file_status.getModificationTime(),
    )


def mark_finished(
    spark: SparkSession, folder: str, marker: str = FINISHED_MARKER
) -> None:
    """Commit a version built from multiple writes by creating its marker file."""
    file_system, location = hadoop_location(spark, f"{folder}/{marker}")
    file_system.create(location).close()


def is_finished(
    spark: SparkSession, version: Version, marker: str = FINISHED_MARKER
) -> bool:
    """Return whether the version is committed, i.e. its marker file exists."""
    return exists(spark, f"{version.folder}/{marker}")


def list_versions(spark: SparkSession, path: str) -> list[Version]:
    """List all versions at `path`, including uncommitted ones, newest first."""
    file_system, location = hadoop_location(spark, path)
    if not file_system.exists(location):
        return []
    names = [entry.getPath().getName() for entry in file_system.listStatus(location)]
    matches = filter(None, map(VERSION_NAME.fullmatch, names))
    return sorted(
        (Version(int(m[1]), m[2] or "", f"{path}/{m[0]}") for m in matches),
        reverse=True,
    )


def finished_versions(spark: SparkSession, path: str) -> Iterator[Version]:
    """Iterate over the committed versions at `path`, newest first."""
    return (
        version for version in list_versions(spark, path) if is_finished(spark, version)
    )


def current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    return next(finished_versions(spark, path), None)


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the current version's directory, for tools that read the files directly."""
    version = current_version(spark, path)
    if version is None:
        raise MissingTableError(f"no finished table at {path}")
    return version.folder


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the directories older than the current version, which no new reader will open."""
    current = current_version(spark, path)
    return [v.folder for v in list_versions(spark, path) if current and v < current]


def next_folder(spark: SparkSession, path: str, tag: str = "") -> str:
    """Return the output directory for the table's next version."""
    next_number = (
        max((version.number for version in list_versions(spark, path)), default=0) + 1
    )
    name = f"v{next_number:06d}-{tag}" if tag else f"v{next_number:06d}"
    if not VERSION_NAME.fullmatch(name):
        raise ValueError(
            f"a tag may hold only letters, digits, '.', '_' and '-', not {tag!r}"
        )
    return f"{path}/{name}"


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the `_SUCCESS` marker even if the cluster config disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def write_table(
    df: DataFrame,
    path: str,
    tag: str = "",
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Write a new version of the Parquet table at `path` and return a DataFrame that reads it."""
    folder = next_folder(df.sparkSession, path, tag)
    writer_with_success_marker(df).parquet(
        folder, partitionBy=list(partition_by) or None, compression=codec
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return (
        written_df.select(list(map(column_named, df.columns)))
        if partition_by
        else written_df
    )


def write_all(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to a named subdirectory of an uncommitted version."""

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    write_jobs = [partial(write, name, df) for name, df in tables.items()]
    return dict(zip(tables, side_by_side(spark, *write_jobs)))


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current version of a table written by `write_table`."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(current_folder(spark, path))
