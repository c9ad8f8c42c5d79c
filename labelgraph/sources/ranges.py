"""Read multiline delimited files in parallel by splitting them into byte ranges.

Spark reads such a file in a single task, because a task starting mid-file cannot tell whether its
first line is inside a quoted field. Here, a first pass parses each byte range under both
assumptions, recording the final quote state, the number of records that start in the range and any
parse error. A prefix scan over these summaries resolves each range's actual starting state and
first row number. A second pass then reads the records that start in each range, continuing past the
range boundary to finish the last one.

The rows and row numbers match those of a sequential read. Only the summaries are shuffled and
materialized, and a task holds one range or one batch of records in memory at a time.
"""

from __future__ import annotations

import io
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, islice, zip_longest
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, StructType

from labelgraph.operators.joins import attach, union_tables
from labelgraph.runtime import materialize, materialize_measured
from labelgraph.schemas import INT, LONG, STRING, struct
from labelgraph.sources.access import open_file
from labelgraph.sources.compressed import (
    can_decompress,
    open_decompressed,
    try_decompress_files,
    is_compressed,
    validate_compressed_file,
)
from labelgraph.sources.files import (
    OK,
    ROWS_PER_BATCH,
    Cells,
    Layout,
    UnusableFileError,
    parse_files,
)
from labelgraph.sources.listing import Listing, estimate_task_count, repartition_files
from labelgraph.sources.records import (
    COMMA,
    OPEN_QUOTE,
    TAB,
    UnclosedQuoteError,
    read_records,
)

SMALLEST_RANGE = 256 << 10
LARGEST_RANGE = 16 << 20
LARGEST_UNSPLIT_FILE = 8 << 20
LONGEST_HEADER = 1 << 20

NOTE = struct(ends_inside=BooleanType(), n_records=LONG, fault=STRING)
HEAD = struct(status=STRING, sep=STRING, positions=ArrayType(INT), width=INT)


def read_delimited_header(file: BinaryIO, sep: str | None = None) -> tuple[str, Cells]:
    """Return the separator and header. `sep` defaults to tab if the first line has one, else comma."""
    head = file.read(LONGEST_HEADER + 1)
    if len(head) > LONGEST_HEADER:
        head = head[: head.rfind(b"\n") + 1]
        if not head.strip():
            raise UnusableFileError("no_header")
    sep = sep or (TAB if b"\t" in head.lstrip(b"\r\n").partition(b"\n")[0] else COMMA)
    return sep, dict(enumerate(next(read_records(io.BytesIO(head), sep), [])))


def _inspect_header(
    layout: Layout, sep: str | None, _name: str, file: BinaryIO
) -> list[dict]:
    try:
        sep, header = read_delimited_header(file, sep)
        width = None if layout.ragged else len(header)
        return [
            {"status": OK, "sep": sep, "positions": layout.find(header), "width": width}
        ]
    except UnusableFileError as error:
        return [{"status": str(error)}]


def _open_at_line(path: str, start: int, end: int) -> BinaryIO:
    """Open the file at the first line starting in the byte range, or at `end` if there is none."""
    file = open_file(path)
    if start:
        file.seek(start - 1)
        file.readline(end - start + 1)
    return file


def _scan_lines(lines: list[bytes], sep: str, at_start: bool, in_quotes: bool) -> dict:
    n_records = -in_quotes
    try:
        for _ in read_records(lines or [b""], sep, at_start, in_quotes):
            n_records += 1
    except UnclosedQuoteError:
        return {"ends_inside": True, "n_records": n_records + 1}
    except UnusableFileError as error:
        return {"ends_inside": False, "n_records": 0, "fault": str(error)}
    return {"ends_inside": False, "n_records": n_records}


def scan_range(path: str, sep: str, start: int, end: int) -> list[dict]:
    """Summarize the lines that begin in a byte range twice: starting outside, then inside quotes."""
    with _open_at_line(path, start, end) as file:
        n_bytes = end - file.tell()
        lines = (
            io.BytesIO(file.read(n_bytes - 1) + file.readline()).readlines()
            if n_bytes > 0
            else []
        )
    return [
        _scan_lines(lines, sep, start == 0, in_quotes) for in_quotes in (False, True)
    ]


def _scan_range_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranges = batch.select(["path", "sep", "start", "end"]).to_pylist()
        summaries = pa.array(
            (scan_range(**row) for row in ranges), pa.list_(to_arrow_type(NOTE))
        )
        yield batch.append_column("notes", summaries)


def _resolve_range_states(scanned_ranges: DataFrame) -> DataFrame:
    """Add each range's starting state (`in_quotes`), the matching scan summary and `first_row`.

    A range preserves the quote state, flips it, or resets it to a value independent of its starting
    state. The state is therefore determined by the last reset and the number of flips since.
    """
    file_window = Window.partitionBy("file_id").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def over_preceding(aggregate: Column) -> Column:
        return coalesce(aggregate.over(preceding_window), lit(0))

    from_outside, from_inside = (col("notes")[state].ends_inside for state in (0, 1))
    n_flips = over_preceding(count_if(from_outside & ~from_inside))
    reset_offset = when(
        from_outside == from_inside, from_outside.cast("long") + col("flips")
    )
    state = (over_preceding(last(reset_offset, ignorenulls=True)) + col("flips")) % 2
    return (
        scanned_ranges.withColumn("flips", n_flips)
        .withColumn("in_quotes", state == 1)
        .withColumn("note", col("notes")[col("in_quotes").cast("int")])
        .select(
            "*", "note.*", over_preceding(F.sum("note.n_records")).alias("first_row")
        )
        .drop("notes", "note", "flips")
    )


def _extract_columns(
    records: Sequence[list[str]], positions: Sequence[int | None]
) -> Iterator[pa.Array]:
    """Yield one Arrow array per column position, with nulls for empty or missing values."""
    by_position = dict(enumerate(zip_longest(*records)))
    nulls = [None] * len(records)
    for position in positions:
        values = pa.array(by_position.get(position, nulls), pa.string())
        yield pc.if_else(pc.equal(values, ""), None, values)


def _read_range(row: dict) -> Iterator[list[pa.Array]]:
    """Yield batches of row numbers and selected columns for the records that start in a range."""
    with _open_at_line(row["path"], row["start"], row["end"]) as file:
        records = read_records(file, row["sep"], row["start"] == 0, row["in_quotes"])
        range_records = islice(
            records, row["in_quotes"], row["in_quotes"] + row["n_records"]
        )
        data_records = (
            pair for pair in enumerate(range_records, row["first_row"]) if pair[0] > 0
        )
        for batch in batched(data_records, ROWS_PER_BATCH):
            for row_no, fields in batch if row["width"] else ():
                if len(fields) != row["width"]:
                    raise ValueError(
                        f"record {row_no} of {row['path']} has {len(fields)} fields"
                    )
            row_numbers, fields = zip(*batch)
            yield [
                pa.array(row_numbers, pa.int64()),
                *_extract_columns(fields, row["positions"]),
            ]


def _read_range_records(
    ranges: DataFrame, id_columns: list[str], layout: Layout
) -> DataFrame:
    record_schema = struct(row_no=LONG, **dict.fromkeys(layout.columns, STRING))
    schema = StructType([*ranges.select(id_columns).schema, *record_schema])

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                for columns in _read_range(row):
                    file_metadata = batch.select(id_columns).take(
                        [index] * len(columns[0])
                    )
                    yield pa.record_batch(
                        file_metadata.columns + columns, names=schema.names
                    )

    return ranges.mapInArrow(read_partition, schema).withColumn("status", lit(OK))


def _first_error_per_file(ranges: DataFrame) -> DataFrame:
    """Return each file's first parse error as `fault`, omitting files without errors."""
    first_error = min_by("fault", when(isnotnull("fault"), col("start")))
    unclosed_quote = when(max_by("ends_inside", "start"), OPEN_QUOTE)
    return (
        ranges.groupBy("file_id")
        .agg(coalesce(first_error, unclosed_quote).alias("fault"))
        .dropna()
    )


def _read_whole_file(
    layout: Layout, sep: str | None, name: str, file: BinaryIO
) -> Iterator[dict]:
    """Validate the entire file, then yield its status row and, if it is valid, its records."""
    try:
        validate_compressed_file(name, file)
        sep, header = read_delimited_header(open_decompressed(name, file), sep)
        deque(read_records(open_decompressed(name, file), sep), maxlen=0)
        positions = layout.find(header)
    except UnusableFileError as error:
        yield {"status": str(error)}
        return
    yield {"status": OK}
    for row_no, fields in islice(
        enumerate(read_records(open_decompressed(name, file), sep)), 1, None
    ):
        yield {
            "status": OK,
            "row_no": row_no,
            **layout.pick(dict(enumerate(fields)), positions),
        }


def read_per_file(
    files: DataFrame, layout: Layout, sep: str | None = None
) -> DataFrame:
    """Read each file in a single task, returning the same rows as `read_in_ranges`.

    Suitable for many small files. Compressed files are decompressed on the fly.
    """
    schema = struct(status=STRING, row_no=LONG, **dict.fromkeys(layout.columns, STRING))
    return parse_files(files, partial(_read_whole_file, layout, sep), schema)


def read_in_ranges(
    listing: Listing,
    layout: Layout,
    sep: str | None = None,
    range_bytes: int | None = None,
) -> DataFrame:
    """Return one `status` row per file, plus one row per record for files with status `ok`.

    `row_no` is the 1-based record number within the file, excluding the header. A file with any
    parse error produces no records, and its status reports the first error. By default, ranges are
    sized to use all cores. Files listed with their `content` cannot be split and are read serially.
    """
    if "content" in listing.files.columns:
        return read_per_file(listing.files, layout, sep)
    spark = listing.files.sparkSession
    bytes_per_core = listing.n_bytes // spark.sparkContext.defaultParallelism + 1
    range_size = range_bytes or min(max(bytes_per_core, SMALLEST_RANGE), LARGEST_RANGE)
    offsets = sequence(
        lit(0), greatest(col("place.length") - 1, lit(0)), lit(range_size)
    )
    files = listing.files.withColumn("place", F.struct("path", "length"))
    headers, n_ranges = materialize_measured(
        parse_files(files, partial(_inspect_header, layout, sep), HEAD),
        "heads",
        F.sum(size(offsets)),
    )
    id_columns = headers.columns[: headers.columns.index("place")]
    n_partitions = estimate_task_count(spark, n_ranges or 0, listing.n_bytes)
    ranges = (
        headers.where(col("status") == OK)
        .withColumn("start", explode(offsets))
        .selectExpr("*", "place.path", f"start + {range_size} AS end")
        .drop("place", "status")
    )
    schema = StructType([*ranges.schema, *struct(notes=ArrayType(NOTE))])
    scanned_ranges = ranges.repartition(n_partitions).mapInArrow(
        _scan_range_batches, schema
    )
    resolved_ranges = materialize(_resolve_range_states(scanned_ranges), "ranges")
    errors = _first_error_per_file(resolved_ranges)
    valid_ranges = attach(
        resolved_ranges.where("n_records > 0"), errors, ["file_id"], "left_anti"
    )
    status = coalesce("fault", "status").alias("status")
    statuses = headers.join(errors, "file_id", "left").select(*id_columns, status)
    return union_tables(
        [
            statuses,
            _read_range_records(
                valid_ranges.repartition(n_partitions), id_columns, layout
            ),
        ]
    )


def _read_compressed(
    compressed_files: DataFrame, layout: Layout, sep: str | None
) -> DataFrame:
    if not can_decompress(compressed_files.sparkSession):
        return read_per_file(compressed_files, layout, sep)
    decompressed, failed_files = try_decompress_files(compressed_files)
    return union_tables([read_in_ranges(decompressed, layout, sep), failed_files])


def read_by_size(files: DataFrame, layout: Layout, sep: str | None = None) -> DataFrame:
    """Choose a read strategy by file size, returning the same rows as `read_in_ranges`.

    Each file needs either `content` or a `path` and `length`. Only large files without `content`
    are split into ranges; the rest are each read in a single task. Any file may be compressed, and
    a truncated or corrupt one gets status `bad_compression`.
    """
    if "length" not in files.columns:
        return read_per_file(files, layout, sep)
    is_path_only = isnull("content") if "content" in files.columns else lit(True)
    is_large = (coalesce("length", lit(0)) > LARGEST_UNSPLIT_FILE) & is_path_only
    has_codec = is_compressed(col("file_name"))
    uncompressed, compressed = (
        repartition_files(files.where(is_large & condition))
        for condition in (~has_codec, has_codec)
    )
    results = [read_per_file(files.where(~is_large), layout, sep)]
    if uncompressed.n_bytes:
        results.append(read_in_ranges(uncompressed, layout, sep))
    if compressed.n_bytes:
        results.append(_read_compressed(compressed.files, layout, sep))
    return union_tables(results)
