"""Readers for published drug approvals: EMA (EU) workbooks and PMDA (Japan) CSV files.

Publishers add, reorder and rename columns between files, so headers are resolved per file. Every
reader returns one `status` row per file, plus one row with a `row_no` for each record of a valid
file. Results are materialized so that each file is parsed only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from labelgraph.operators.joins import union_tables
from labelgraph.runtime import materialize, side_by_side
from labelgraph.sources.files import named_layout, record_rows
from labelgraph.sources.listing import FileTree
from labelgraph.sources.ranges import read_by_size
from labelgraph.sources.records import BAD_QUOTING, COMMA, OPEN_QUOTE
from labelgraph.sources.workbooks import read_sheets

# Output column names mapped to the headers used in each regulator's files.
EMA_HEADERS = {
    "category": "Category",
    "authorisation_status": "Authorisation status",
    "drug_name": "International non-proprietary name (INN) / common name",
    "text": "Condition / indication",
}
PMDA_HEADERS = {
    "drug_name": "Active Ingredient (underlined: new active ingredient)",
    "text": "Indications",
}
EMA_PREAMBLE_ROWS = 8


def read_workbooks(
    files: DataFrame, headers: Mapping[str, str], skip_rows: int = 0
) -> DataFrame:
    """Read the first sheet of each xlsx file, skipping `skip_rows` rows before the header.

    `row_no` is the sheet row number. Records whose requested columns are all null are dropped.
    """
    parsed_df = read_sheets(files, named_layout(headers), header_row=skip_rows + 1)
    non_empty_df = parsed_df.filter(isnull("row_no") | coalesce(*headers).isNotNull())
    return non_empty_df.withColumn("row_no", col("sheet_row")).drop("sheet_row")


def read_csv_files(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Read UTF-8 CSV files, accepting or rejecting each as a whole. `row_no` is 1-based.

    Large files from a directory listing are split across tasks. Files may be compressed.
    """
    parsed_df = read_by_size(files, named_layout(headers), COMMA)
    numbered_df = parsed_df.withColumn("row_no", col("row_no").cast("int"))
    return materialize(
        numbered_df.replace(OPEN_QUOTE, BAD_QUOTING, "status"), "approvals"
    )


def read_ema_files(files: DataFrame) -> DataFrame:
    """Filter the approval files to EMA workbooks and parse them."""
    return read_workbooks(
        files.filter(col("source") == "EMA"), EMA_HEADERS, EMA_PREAMBLE_ROWS
    )


def read_pmda_files(files: DataFrame) -> DataFrame:
    """Filter the approval files to PMDA CSV files and parse them."""
    return read_csv_files(files.filter(col("source") == "PMDA"), PMDA_HEADERS)


def read_approval_files(files: DataFrame) -> DataFrame:
    """Parse and union the files of both regulators. EMA-only columns are null in PMDA rows."""
    readers = (partial(read, files) for read in (read_ema_files, read_pmda_files))
    return union_tables(side_by_side(files.sparkSession, *readers))


def records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record in the parsed files."""
    record_columns = parsed_df.columns[parsed_df.columns.index("row_no") :]
    return record_rows(parsed_df).select("file_id", "source", *record_columns)


def to_approval_files(tree: FileTree, source: str) -> DataFrame:
    """Convert a regulator's listing to `approval_files`; `path` and `length` replace `content`."""
    files = tree.listing.files.drop("root", "folder", "received_at")
    return files.select("file_id", lit(source).alias("source"), *files.columns[1:])


def list_approval_files(
    spark: SparkSession, folders: str | Sequence[str], source: str
) -> DataFrame:
    """List the files under `folders` and convert them with `to_approval_files`."""
    return to_approval_files(FileTree(spark, folders), source)
