"""Read the first sheet of xlsx workbooks with memory usage independent of the row count.

Each sheet is decompressed and parsed incrementally, and the task emits its rows in batches. Most
cells reference the shared strings table, which grows with the sheet. A task caches only the first
entries of that table and emits the rest as rows, which Spark joins to the cells referencing them.
"""

from __future__ import annotations

import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
)
from pyspark.sql.types import MapType

from labelgraph.operators.joins import attach
from labelgraph.runtime import materialize_measured
from labelgraph.schemas import INT, LONG, STRING, struct
from labelgraph.sources.files import (
    OK,
    XML_ERRORS,
    ZIP_ERRORS,
    Cells,
    Layout,
    UnusableFileError,
    parse_files,
    parse_xml,
    stream_xml,
)

BAD_WORKBOOK = "bad_workbook"
MAX_SHEET_ROWS = 1 << 20
STRING_CACHE_BYTES = 32 << 20
# The xlsx escape for a control character, or for an underscore that would start such an escape.
ESCAPED_CHAR_PATTERN = re.compile("_x00([01][0-9A-Fa-f]|5[Ff])_")

# Internal columns used only for joins: a shared string's index and text, a record's unresolved
# string indexes by column, and the number of records a file emitted before parsing failed.
WORKING_COLUMNS = {
    "_number": LONG,
    "_string": STRING,
    "_lacks": MapType(STRING, LONG),
    "_withdrawn": LONG,
}


class _SharedStringRef(NamedTuple):
    """An unresolved cell value, held as an index into the shared strings table."""

    number: int


def _namespace(element: Element) -> str:
    return element.tag[: element.tag.rfind("}") + 1]


def _string_text(element: Element, ns: str) -> str:
    """Return the text of a plain or rich text string, excluding phonetic hints."""
    if len(element) == 1 and element[0].tag == ns + "t":
        text = element[0].text or ""
    else:
        text = "".join(
            run.findtext(ns + "t", "") for run in [element, *element.findall(ns + "r")]
        )
    return (
        ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x00" in text
        else text
    )


def _column_position(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


class FirstSheet:
    """Streaming reader for a workbook's first sheet in tab order, regardless of storage order."""

    def __init__(self, file: BinaryIO):
        self._book = zipfile.ZipFile(file)
        self._strings_part = "xl/sharedStrings.xml"
        parts = {}
        for rel in parse_xml(self._book.read("xl/_rels/workbook.xml.rels")):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.get("Id")] = part
            if rel.get("Type", "").endswith("/sharedStrings"):
                self._strings_part = part
        sheet = parse_xml(self._book.read("xl/workbook.xml")).findall(
            "{*}sheets/{*}sheet"
        )[0]
        self._part = parts[
            [value for key, value in sheet.items() if key.endswith("}id")][0]
        ]
        self._kept: dict[int, str] = {}
        self._n_strings = sys.maxsize
        self.rows = self._rows()

    def _strings(self) -> Iterator[str]:
        if self._strings_part in self._book.namelist():
            for element in stream_xml(self._book.open(self._strings_part), depth=1):
                if element.tag == (ns := _namespace(element)) + "si":
                    yield _string_text(element, ns)

    def keep_strings(self, n_bytes: int) -> Iterator[tuple[int, str]]:
        """Cache shared strings up to `n_bytes`, plus all empty ones, and yield the rest."""
        self._n_strings = 0
        for index, text in enumerate(self._strings()):
            self._n_strings, n_bytes = index + 1, n_bytes - sys.getsizeof(text) * 2
            if n_bytes >= 0 or not text:
                self._kept[index] = text
            else:
                yield index, text

    def keeps_all_strings(self) -> bool:
        """Return whether all shared strings are cached, so `rows` has no unresolved references."""
        return len(self._kept) == self._n_strings

    def _not_kept(self, index: int) -> _SharedStringRef:
        if not 0 <= index < self._n_strings:
            raise ValueError(f"there is no shared string {index}")
        return _SharedStringRef(index)

    def _cells(self, row: Element, ns: str) -> Cells:
        cells = {}
        position = -1
        get_cached = self._kept.get
        inline_tag = ns + "is"
        value_tag = ns + "v"
        for cell in row.findall(ns + "c"):
            position = (
                _column_position(cell_ref)
                if (cell_ref := cell.get("r"))
                else position + 1
            )
            if (inline := cell.find(inline_tag)) is not None:
                value = _string_text(inline, ns)
            elif (value := cell.findtext(value_tag)) and cell.get("t") == "s":
                if (value := get_cached(index := int(value))) is None:
                    value = self._not_kept(index)
            cells[position] = value
        return cells

    def _rows(self) -> Iterator[tuple[int, Cells]]:
        """Yield the row number and cells of each non-empty row.

        A row or cell without an explicit reference is placed after the previous one.
        """
        row_no = 0
        for row in stream_xml(self._book.open(self._part), depth=2):
            if row.tag != (ns := _namespace(row)) + "row":
                continue
            prev_row_no = row_no
            row_no = int(row.get("r", row_no + 1))
            if not prev_row_no < row_no <= MAX_SHEET_ROWS:
                raise ValueError(f"a sheet has no row {row_no} after row {prev_row_no}")
            cells = self._cells(row, ns)
            if any(cells.values()):
                yield row_no, cells

    def header(self, row_no: int | None = None) -> Cells:
        """Advance `rows` to `row_no` (default: first non-empty row) and return its cell texts."""
        found_row_no, cells = next(
            (row for row in self.rows if row[0] >= (row_no or 0)), (None, {})
        )
        if row_no not in (None, found_row_no):
            return {}
        unresolved = {
            value.number
            for value in cells.values()
            if isinstance(value, _SharedStringRef)
        }
        indexed = zip(range(max(unresolved, default=-1) + 1), self._strings())
        texts = {
            _SharedStringRef(index): text
            for index, text in indexed
            if index in unresolved
        }
        return {position: texts.get(value, value) for position, value in cells.items()}


def sheet_rows(
    layout: Layout, header_row: int | None, kept_bytes: int, _name: str, file: BinaryIO
) -> Iterator[dict]:
    """Yield a workbook's uncached shared strings, then its records, then its status row."""
    row_no = 0
    try:
        sheet = FirstSheet(file)
        yield from (
            {"_number": n, "_string": text}
            for n, text in sheet.keep_strings(kept_bytes)
        )
        positions = layout.find(sheet.header(header_row))
        has_uncached_strings = not sheet.keeps_all_strings()
        for row_no, (sheet_row, cells) in enumerate(sheet.rows, start=1):
            record = layout.pick(cells, positions)
            if has_uncached_strings:
                unresolved = {
                    name: v.number
                    for name, v in record.items()
                    if isinstance(v, _SharedStringRef)
                }
                record.update(
                    dict.fromkeys(unresolved), _lacks=list(unresolved.items()) or None
                )
            record["status"], record["row_no"], record["sheet_row"] = (
                OK,
                row_no,
                sheet_row,
            )
            yield record
        yield {"status": OK}
    except UnusableFileError as error:
        yield {"status": str(error)}
    except ZIP_ERRORS + XML_ERRORS:
        yield {"status": BAD_WORKBOOK, "_withdrawn": row_no}


def _resolve_shared_strings(
    rows: DataFrame, strings: DataFrame, layout: Layout
) -> DataFrame:
    unresolved = rows.filter("_lacks IS NOT NULL")
    record_key = ["file_id", "row_no"]
    cells = unresolved.select(*record_key, explode("_lacks").alias("column", "_number"))
    text_map = map_from_entries(collect_list(F.struct("column", "_string"))).alias(
        "_found"
    )
    texts = (
        attach(cells, strings, ["file_id", "_number"], "inner")
        .groupBy(record_key)
        .agg(text_map)
    )
    values = {name: coalesce(name, col("_found")[name]) for name in layout.columns}
    resolved = unresolved.join(texts, record_key).withColumns(values).drop("_found")
    return rows.filter("_lacks IS NULL").unionByName(resolved)


def read_sheets(
    files: DataFrame,
    layout: Layout,
    header_row: int | None = None,
    kept_bytes: int = STRING_CACHE_BYTES,
) -> DataFrame:
    """Return one `status` row per file, plus one row per record for files with status `ok`.

    The header is at `header_row`, defaulting to the first non-empty row. Records are the non-empty
    rows after it: `row_no` numbers them from 1, and `sheet_row` is their row number in the sheet.
    A parse failure anywhere in a workbook drops all its records. `file_id` must be unique per file.
    """
    value_fields = dict.fromkeys(layout.columns, STRING)
    schema = struct(
        status=STRING, row_no=LONG, sheet_row=INT, **value_fields, **WORKING_COLUMNS
    )
    parsed = parse_files(
        files, partial(sheet_rows, layout, header_row, kept_bytes), schema
    )
    counts = F.struct(count("_number"), F.sum("_withdrawn"))
    parsed, (n_uncached_strings, n_invalid_records) = materialize_measured(
        parsed, "sheets", counts
    )
    rows = parsed.filter("_number IS NULL")
    if n_invalid_records:
        corrupt_files = parsed.filter("_withdrawn > 0").select(
            "file_id", lit(OK).alias("status")
        )
        rows = attach(rows, corrupt_files, ["file_id", "status"], "left_anti")
    if n_uncached_strings:
        strings = parsed.filter("_number IS NOT NULL").select(
            "file_id", "_number", "_string"
        )
        rows = _resolve_shared_strings(rows, strings, layout)
    return rows.drop(*WORKING_COLUMNS)
