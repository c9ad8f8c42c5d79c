"""Shared utilities for parsing files represented as DataFrame rows."""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelgraph.sources.access import open_file

OK = "ok"

# A file row either holds its content inline or references it by path.
BYTES_COLUMNS = ("content", "path", "length")
ROWS_PER_BATCH = 1000
XML_CHUNK_BYTES = 1 << 16

# Exceptions raised by `zipfile` for truncated, corrupt, encrypted or unsupported archives.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Exceptions raised by the XML parser for malformed documents and unknown encodings.
XML_ERRORS = (ElementTree.ParseError, LookupError, ValueError)

# A row's cell values, keyed by column position.
Cells = dict[int, str | None]


class UnusableFileError(Exception):
    """Raised to reject a file. The message becomes the file's `status`."""


class Layout(NamedTuple):
    """The columns to read from tabular files with a header row.

    `find` maps a header to each column's position (None for a missing optional column) or raises
    `UnusableFileError`. If `ragged` is true, short records are padded with nulls and long records
    are truncated.
    """

    columns: Sequence[str]
    find: Callable[[Cells], list[int | None]]
    ragged: bool = True

    def pick(self, cells: Cells, positions: Sequence[int | None]) -> dict:
        """Map column names to a row's values, using None for empty or missing cells."""
        return {
            name: cells.get(position) or None
            for name, position in zip(self.columns, positions)
        }


def first_header_positions(header: Cells) -> dict[str | None, int]:
    """Map each header name to the position of its first occurrence."""
    return {header[position]: position for position in sorted(header, reverse=True)}


def named_layout(headers: Mapping[str, str], ragged: bool = True) -> Layout:
    """Build a layout of required columns, matched by header name regardless of position."""
    header_names = list(headers.values())

    def find_positions(header: Cells) -> list[int]:
        positions = first_header_positions(header)
        if missing := [name for name in header_names if name not in positions]:
            raise UnusableFileError(f"missing_header: {'; '.join(missing)}")
        return [positions[name] for name in header_names]

    return Layout(list(headers), find_positions, ragged)


def file_suffix(name: Column) -> Column:
    """Return the lowercase file extension, including the dot, or an empty string if it has none."""
    return lower(regexp_extract(name, r"\.[^./]*$", 0))


class _NoDoctypeTreeBuilder(ElementTree.TreeBuilder):
    def doctype(self, name, public_id, system_id):
        raise ElementTree.ParseError("a DOCTYPE is not allowed")


def parse_xml(document: bytes | str) -> ElementTree.Element:
    """Parse untrusted XML, rejecting DOCTYPEs to prevent entity expansion and XXE attacks."""
    return ElementTree.fromstring(
        document, ElementTree.XMLParser(target=_NoDoctypeTreeBuilder())
    )


def stream_xml(document: BinaryIO, depth: int) -> Iterator[ElementTree.Element]:
    """Stream the elements at `depth` below the root of untrusted XML, freeing each once yielded."""
    builder = _NoDoctypeTreeBuilder()
    parent_xpath = "/".join("*" * depth)
    # A wrapper element gives access to the partially built tree during parsing.
    wrapper = builder.start("holder", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := document.read(XML_CHUNK_BYTES):
        parser.feed(chunk)
        for parent in wrapper.findall(parent_xpath):
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from wrapper.findall(f"{parent_xpath}/*")


def _open(row: dict) -> BinaryIO:
    if row.get("content") is None and row.get("path"):
        return open_file(row["path"])
    return io.BytesIO(row.get("content") or b"")


def parse_files(
    files: DataFrame,
    parse: Callable[[str, BinaryIO], Iterable[dict]],
    parsed_schema: StructType,
) -> DataFrame:
    """Expand each file into the rows from `parse(file_name, file)`, keeping its metadata columns.

    Files are parsed in the task that reads them, so their content is never shuffled. Output rows
    are emitted in small batches.
    """
    metadata_fields = [
        field for field in files.schema if field.name not in BYTES_COLUMNS
    ]
    metadata_columns = [field.name for field in metadata_fields]
    input_columns = [
        name for name in files.columns if name in ("file_name", *BYTES_COLUMNS)
    ]
    arrow_schema = to_arrow_schema(parsed_schema)

    def parse_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, dict]]:
        for file_index, row in enumerate(
            map(pa.StructScalar.as_py, batch.to_struct_array())
        ):
            with _open(row) as file:
                yield from (
                    (file_index, record) for record in parse(row["file_name"], file)
                )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batched(
                parse_batch(batch.select(input_columns)), ROWS_PER_BATCH
            ):
                file_indices, rows = map(list, zip(*chunk))
                parsed = pa.RecordBatch.from_pylist(rows, arrow_schema)
                columns = (
                    batch.select(metadata_columns).take(file_indices).columns
                    + parsed.columns
                )
                yield pa.RecordBatch.from_arrays(
                    columns, metadata_columns + arrow_schema.names
                )

    return files.mapInArrow(
        parse_batches, StructType(metadata_fields + parsed_schema.fields)
    )


def file_status_rows(parsed: DataFrame) -> DataFrame:
    """Return the single `status` row of each parsed tabular file."""
    return parsed.where("row_no IS NULL")


def record_rows(parsed: DataFrame) -> DataFrame:
    """Return the data records of parsed tabular files, excluding status rows."""
    return parsed.where("row_no IS NOT NULL")


def readable(parsed: DataFrame) -> DataFrame:
    """Return the files that were parsed successfully."""
    return parsed.where(col("status") == OK)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the identifying columns and `reason` for each rejected file."""
    id_columns = parsed.columns[: parsed.columns.index("status")]
    return parsed.where(col("status") != OK).select(
        *id_columns, col("status").alias("reason")
    )


def require_records(parsed: DataFrame) -> DataFrame:
    """Return `record_rows`, or raise `UnusableFileError` with the reason if a file was rejected."""
    for file in rejected(parsed).head(1):
        raise UnusableFileError(file.reason)
    return record_rows(parsed)
