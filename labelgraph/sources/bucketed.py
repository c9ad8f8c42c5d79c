"""Tables bucketed by a join key, so that joins on that key do not shuffle them.

Spark reads bucketing metadata only from its catalog, so each read and write temporarily registers
the directory as an external table. The bucket count is encoded in the directory name. No metastore
is required, and dropping the external table does not delete any files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labelgraph.sources.stored import (
    finished_versions,
    writer_with_success_marker,
    next_folder,
    qualify_path,
)

TAG_PATTERN = re.compile(r"(?P<name>.*)-in-(?P<n_buckets>\d+)")


@dataclass(frozen=True)
class BucketedTable:
    """A table of named parts that share a `schema` and are bucketed and sorted by `keys`.

    The bucket count is fixed to the number of shuffle partitions at the first write. An equi-join
    on all keys shuffles only the other side. As with any stored table, a part is visible only once
    it is committed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def names(self) -> list[str]:
        """Return the part names, newest first."""
        return list(self._folders())

    def write(self, df: DataFrame, name: str) -> None:
        """Write `df` as a new part."""
        n_buckets = self._n_buckets()
        folder = qualify_path(
            self.spark, next_folder(self.spark, self.path, f"{name}-in-{n_buckets}")
        )
        writer = writer_with_success_marker(
            df.select(self.schema.names).repartition(n_buckets, *self.keys)
        )
        with self._catalog_name() as table:
            bucketed_writer = writer.bucketBy(n_buckets, *self.keys).sortBy(*self.keys)
            bucketed_writer.saveAsTable(table, "parquet", path=folder)

    def read(self, name: str, *other_names: str) -> DataFrame:
        """Read the named parts as a single bucketed table."""
        folders = self._folders()
        keys = ", ".join(self.keys)
        pattern = ",".join(
            folders[part].rpartition("/")[2] for part in (name, *other_names)
        )
        location = f"{qualify_path(self.spark, self.path)}/{{{pattern}}}"
        with self._catalog_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({self.schema.toDDL()}) USING parquet CLUSTERED BY ({keys}) "
                f"SORTED BY ({keys}) INTO {self._n_buckets()} BUCKETS LOCATION {{location}}",
                location=location,
            )
            return self.spark.table(table)

    def _folders(self) -> dict[str, str]:
        folders = {}
        for part in finished_versions(self.spark, self.path):
            folders.setdefault(TAG_PATTERN.fullmatch(part.tag)["name"], part.folder)
        return folders

    def _n_buckets(self) -> int:
        for part in finished_versions(self.spark, self.path):
            return int(TAG_PATTERN.fullmatch(part.tag)["n_buckets"])
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        table = f"labelgraph_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
