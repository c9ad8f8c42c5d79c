"""Write a DataFrame of any size as a single sorted delimited file.

Tasks sort the rows and write part files. On a mounted file system, tasks then copy the parts to
their offsets in the output file in parallel. File systems with native concatenation, such as HDFS,
merge the parts themselves. Only on other storage is the data streamed through the driver, one
buffer at a time.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import reduce
from itertools import accumulate
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    lit,
    replace,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, TimestampType

from labelgraph.functions import ColumnOrName, column_named
from labelgraph.sources.access import resolve_filesystem
from labelgraph.sources.delimited import CSV_OPTIONS, TAB
from labelgraph.sources.stored import hadoop_location, qualify_path

CONCAT_CAPABILITY = "fs.capability.paths.concat"
COPY_BUFFER_BYTES = 1 << 20


def _as_text(field: StructField) -> Column:
    value = column_named(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return to_json(value)
    if isinstance(field.dataType, TimestampType):
        return date_format(value, CSV_OPTIONS["timestampFormat"])
    return value.cast("string")


def _format_record(values: Sequence[Column], sep: str) -> Column:
    """Format values as a delimited record, quoting only where needed. The result is never blank."""

    def format_field(value: Column) -> Column:
        needs_quoting = reduce(
            or_, (value.contains(character) for character in f'{sep}"\r\n')
        )
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(needs_quoting, quoted).otherwise(coalesce(value, lit("")))

    line = concat_ws(sep, *map(format_field, values))
    return line if len(values) > 1 else when(line == "", '""').otherwise(line)


def _get_part_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Return the size of each non-empty part file, keyed by path, in partition order."""
    file_system, location = hadoop_location(spark, directory)
    sizes = {
        file.getPath().getName(): file.getLen()
        for file in file_system.listStatus(location)
    }
    names = [name for name, size in sizes.items() if name.startswith("part-") and size]
    names.sort(key=lambda name: int(name.split("-")[1]))
    return {f"{directory}/{name}": sizes[name] for name in names}


def _copy_parts_to_offsets(
    spark: SparkSession, parts: dict[str, int], joined: str
) -> None:
    """Copy the part files to their offsets in `joined` in parallel. Task retries are idempotent."""
    target = resolve_filesystem(joined)[1]
    part_offsets = list(
        zip(
            (resolve_filesystem(part)[1] for part in parts),
            accumulate(parts.values(), initial=0),
        )
    )
    with open(target, "xb") as file:
        file.truncate(sum(parts.values()))

    def copy_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, offset in (
                part_offsets[index] for index in batch["id"].to_pylist()
            ):
                with open(source, "rb") as part, open(target, "r+b") as file:
                    file.seek(offset)
                    shutil.copyfileobj(part, file, COPY_BUFFER_BYTES)
            yield batch

    spark.range(len(part_offsets), numPartitions=len(part_offsets)).mapInArrow(
        copy_parts, "id long"
    ).count()


def _concat_in_store(spark: SparkSession, parts: dict[str, int], joined: str) -> None:
    file_system, target = hadoop_location(spark, joined)
    hadoop = spark._jvm.org.apache.hadoop
    sources = list(map(hadoop.fs.Path, parts))
    if file_system.hasPathCapability(target, CONCAT_CAPABILITY):
        file_system.create(target).close()
        file_system.concat(target, _to_java_array(spark, hadoop.fs.Path, sources))
        return
    with closing(file_system.create(target)) as output:
        for source in sources:
            with closing(file_system.open(source)) as part:
                hadoop.io.IOUtils.copyBytes(part, output, COPY_BUFFER_BYTES)


def _to_java_array(spark: SparkSession, element_type, values: Sequence):
    array = spark.sparkContext._gateway.new_array(element_type, len(values))
    array[:] = values
    return array


def _publish(spark: SparkSession, staged_path: str, path: str) -> None:
    fs = spark._jvm.org.apache.hadoop.fs
    source = fs.Path(staged_path)
    target = fs.Path(path)
    rename_options = _to_java_array(
        spark, fs.Options.Rename, [fs.Options.Rename.OVERWRITE]
    )
    context = fs.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, target, rename_options)


def write_single_file(
    df: DataFrame,
    path: str,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str] | None = None,
    sep: str = TAB,
) -> None:
    """Write `columns` (default: all), sorted by `order_by`, to one file at `path` with a header.

    The output is UTF-8 with LF line endings. Values containing the separator, a quote, CR or LF are
    quoted. Nulls are written as empty strings and nested values as JSON. The file is assembled in a
    new hidden staging directory next to `path` and replaces any existing file only once complete.
    """
    spark = df.sparkSession
    fields = [df.schema[name] for name in columns or df.columns]
    path = qualify_path(spark, path)
    file_system, target = hadoop_location(spark, path)
    if file_system.isDirectory(target):
        raise IsADirectoryError(path)
    staging_dir = f"{path.rpartition('/')[0]}/.parts-{uuid.uuid4().hex}"
    header = spark.range(1, numPartitions=1).select(
        _format_record([lit(f.name) for f in fields], sep)
    )
    records = df.orderBy(*order_by).select(
        _format_record(list(map(_as_text, fields)), sep)
    )
    try:
        parts = {}
        for lines in (header, records):
            lines.write.mode("append").option("maxRecordsPerFile", 0).text(
                staging_dir, "none", "\n"
            )
            parts |= _get_part_sizes(spark, staging_dir)
        concat_parts = (
            _copy_parts_to_offsets if path.startswith("file:") else _concat_in_store
        )
        concat_parts(spark, parts, f"{staging_dir}/joined")
        _publish(spark, f"{staging_dir}/joined", path)
    finally:
        file_system.delete(hadoop_location(spark, staging_dir)[1], True)
