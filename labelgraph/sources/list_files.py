"""Read lists saved by this project or legacy tools as workbooks or delimited files of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labelgraph.operators.joins import union_tables
from labelgraph.operators.merging import SPREADSHEET_HEADERS
from labelgraph.runtime import materialize, side_by_side
from labelgraph.schemas import PAIR_KEY
from labelgraph.sources.access import open_file
from labelgraph.sources.compressed import infer_codec, decompress_files, inner_suffix
from labelgraph.sources.files import (
    BYTES_COLUMNS,
    XML_ERRORS,
    ZIP_ERRORS,
    Cells,
    Layout,
    UnusableFileError,
    first_header_positions,
    require_records,
    file_suffix,
)
from labelgraph.sources.listing import FileTree, Listing
from labelgraph.sources.ranges import (
    read_delimited_header,
    read_by_size,
    read_in_ranges,
)
from labelgraph.sources.workbooks import BAD_WORKBOOK, FirstSheet, read_sheets

COLUMNS = (
    "drug_name",
    "drug_id",
    "drug_label",
    "disease_name",
    "disease_id",
    "disease_label",
    "text",
)
WORKBOOK_SUFFIX = ".xlsx"
DELIMITED_SUFFIXES = (".tsv", ".csv")

# Map the ground-truth table's column names to the canonical names.
_COLUMN_ALIASES = {"active_ingredients": "drug_name", "source_text": "text"}


def _normalize_header(header: str | None) -> str | None:
    name = SPREADSHEET_HEADERS.get(header, header)
    return _COLUMN_ALIASES.get(name, name)


def _find_legacy_columns(header: Cells) -> list[int | None]:
    positions = first_header_positions(
        {position: _normalize_header(text) for position, text in header.items()}
    )
    if missing := [name for name in PAIR_KEY if name not in positions]:
        raise UnusableFileError(f"missing_column: {', '.join(missing)}")
    return [positions.get(name) for name in COLUMNS]


def read_legacy_lists(listing: Listing) -> DataFrame:
    """Return one `status` row per file and one row per record, using the canonical column names.

    Each file's layout is inferred from its header. Saved row indexes and other unknown columns are
    dropped, and empty or missing values become null. Files missing either ID column are rejected.
    Delimited files may be compressed (e.g. `list.tsv.gz`) and are rejected if truncated or corrupt.
    """
    files = listing.files
    layout = Layout(COLUMNS, _find_legacy_columns)
    suffix = file_suffix(col("file_name"))
    uncompressed = listing._replace(
        files=files.filter(suffix.isin(*DELIMITED_SUFFIXES))
    )
    is_compressed = inner_suffix(col("file_name")).isin(*DELIMITED_SUFFIXES)
    uncompressed_rows, compressed_rows, workbook_rows = side_by_side(
        files.sparkSession,
        lambda: read_in_ranges(uncompressed, layout),
        lambda: read_by_size(files.filter(is_compressed), layout),
        lambda: read_sheets(files.filter(suffix == WORKBOOK_SUFFIX), layout),
    )
    workbook_rows = workbook_rows.drop("sheet_row").replace(
        BAD_WORKBOOK, "unreadable", "status"
    )
    unsupported = files.filter(
        ~suffix.isin(WORKBOOK_SUFFIX, *DELIMITED_SUFFIXES) & ~is_compressed
    ).drop(*BYTES_COLUMNS)
    ignored = unsupported.withColumn("status", lit("ignored"))
    # The workbook rows are already materialized.
    delimited_rows = materialize(
        union_tables([uncompressed_rows, compressed_rows]), "older-lists"
    )
    return union_tables([delimited_rows, workbook_rows, ignored])


def _read_header(path: str, is_workbook: bool, options: dict) -> Cells:
    with open_file(path) as file:
        if not is_workbook:
            return read_delimited_header(file, options.get("sep"))[1]
        try:
            return FirstSheet(file).header(options.get("header_row"))
        except ZIP_ERRORS + XML_ERRORS as error:
            raise UnusableFileError(BAD_WORKBOOK) from error


def read_list_file(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read one xlsx workbook or delimited file, adding a 1-based `row_no` column.

    The other columns are strings named from the header; an empty or duplicate name becomes `_cN`,
    where N is the column position. Empty values become null. A malformed file raises
    `UnusableFileError` with the reason. Delimited files ending in `.gz`, `.bz2` or `.zst` are
    decompressed. `options` are passed to `read_sheets` or `read_in_ranges`.
    """
    tree = FileTree(spark, path)
    is_workbook = path.lower().endswith(WORKBOOK_SUFFIX)
    listing = tree.listing
    uncompressed_path = tree.roots[0]
    if infer_codec(path):
        listing = decompress_files(listing.files)
        uncompressed_path = listing.files.first().path
    header = _read_header(uncompressed_path, is_workbook, options)
    column_names = ["row_no"]
    for position, name in header.items():
        is_available = name and name.lower() not in map(str.lower, column_names)
        column_names.append(name if is_available else f"_c{position}")
    layout = Layout([f"_c{position}" for position in header], lambda _: list(header))
    if is_workbook:
        parsed = read_sheets(listing.files, layout, **options)
    else:
        parsed = read_in_ranges(listing, layout, **options)
    return require_records(parsed).select("row_no", *layout.columns).toDF(*column_names)
