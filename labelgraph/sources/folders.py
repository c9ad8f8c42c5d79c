"""Access to the tables in a job's input and output directories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from labelgraph.runtime import scratch_folder, side_by_side
from labelgraph.schemas import TABLES, require_columns
from labelgraph.sources.access import resolve_filesystem
from labelgraph.sources.approvals import list_approval_files
from labelgraph.sources.delimited import COMMA, TAB, read_delimited, write_delimited
from labelgraph.sources.labels import list_label_archives
from labelgraph.sources.stored import (
    to_exact_glob,
    current_version,
    exists,
    qualify_path,
    read_table,
    write_table,
)

SUFFIXES = {TAB: "tsv", COMMA: "csv"}

# Tables whose values never contain line breaks, which makes their text files splittable.
ID_ONLY_TABLES = ("ontology_edges", "graph_edges")

# By default, a file stream ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def _footer_matches_schema(path: str, schema: StructType) -> bool:
    """Return whether `path` is a single Parquet file with these columns, without a Spark job."""
    try:
        file_system, location = resolve_filesystem(path)
        file_schema = pq.read_metadata(
            location, filesystem=file_system
        ).schema.to_arrow_schema()
        arrow_types = {name: file_schema.field(name).type for name in schema.names}
        return all(
            from_arrow_type(arrow_types[field.name]) == field.dataType
            for field in schema
        )
    except (pa.ArrowException, OSError, KeyError, TypeError):
        return False


class Inputs:
    """A directory of input tables, each stored as a `NAME.parquet` file or directory.

    A table can also come from `NAME.tsv`, `NAME.csv`, an upstream job's `NAME` output, or a path in
    `path_overrides`. Tables are read with their declared schema, and a missing column raises an
    error.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        path_overrides: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.elsewhere = dict(path_overrides or {})
        self._checked: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def require(self, *names: str) -> None:
        """Raise an error unless each named table exists and has its declared columns."""
        side_by_side(self.spark, *(partial(self._read, name) for name in names))

    def path(self, name: str) -> str:
        """Resolve the path of the named table."""
        if name in self.elsewhere:
            return self.elsewhere[name]
        paths = [
            f"{self.folder}/{name}.{suffix}"
            for suffix in ("parquet", *SUFFIXES.values())
        ]
        for path in paths:
            if exists(self.spark, path):
                return path
        version = current_version(self.spark, f"{self.folder}/{name}")
        return version.folder if version else paths[0]

    def _read(self, name: str, stream: DataStreamReader | None = None) -> DataFrame:
        path, schema = self.path(name), TABLES[name]
        for sep, suffix in SUFFIXES.items():
            if path.endswith(f".{suffix}"):
                multi_line = name not in ID_ONLY_TABLES
                return read_delimited(
                    self.spark, path, schema, sep, multi_line, stream=stream
                )
        self._check(name, path)
        if stream:
            return stream.schema(schema).parquet(to_exact_glob(path))
        return self.spark.read.schema(schema).parquet(path)

    def _check(self, name: str, path: str) -> None:
        if path in self._checked or _footer_matches_schema(
            qualify_path(self.spark, path), TABLES[name]
        ):
            return
        try:
            require_columns(self.spark.read.parquet(path), TABLES[name], name)
            self._checked.add(path)
        except AnalysisException as error:
            # Treat a directory with no files yet as an empty table.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise

    def label_archives(self, folders: str | Sequence[str] | None = None) -> DataFrame:
        """List the zip files under `folders`, defaulting to the `label_archives` table."""
        return (
            list_label_archives(self.spark, folders)
            if folders
            else self["label_archives"]
        )

    def approval_files(
        self, source: str, folders: str | Sequence[str] | None = None
    ) -> DataFrame:
        """List one regulator's files under `folders`, defaulting to the `approval_files` table."""
        if folders:
            return list_approval_files(self.spark, folders, source)
        return self["approval_files"].where(col("source") == source)

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        options = {
            "maxFileAge": UNLIMITED_FILE_AGE,
            "maxFilesPerTrigger": files_per_batch,
        }
        return self._read(name, self.spark.readStream.options(**options))


class Outputs:
    """A directory of named outputs. Defaults to a new directory in shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else scratch_folder(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def save(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Replace a Parquet table and return the rows as written."""
        return write_table(df, self.path(name), partition_by=partition_by)

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        writes = [partial(self.save, name, df) for name, df in tables.items()]
        return dict(zip(tables, side_by_side(self.spark, *writes)))

    def export(self, name: str, df: DataFrame, sep: str = TAB) -> str:
        """Replace the `NAME_tsv` or `NAME_csv` export and return its output directory."""
        return write_delimited(df, self.path(f"{name}_{SUFFIXES[sep]}"), sep)

    def save_and_export(self, name: str, df: DataFrame, sep: str = TAB) -> DataFrame:
        """Save a Parquet table and also export it as `NAME_tsv` or `NAME_csv`."""
        saved_df = self.save(name, df)
        self.export(name, saved_df, sep)
        return saved_df

    def has(self, name: str) -> bool:
        """Return whether the named table has been saved."""
        return current_version(self.spark, self.path(name)) is not None

    def read(self, name: str) -> DataFrame:
        """Read the current version of a saved table."""
        return read_table(self.spark, self.path(name))
