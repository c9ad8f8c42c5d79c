"""Read and write CSV and TSV files with a header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, to_json
from pyspark.sql.types import ArrayType, MapType, StructType
from pyspark.sql.streaming import DataStreamReader

from labelgraph.operators.joins import estimate_size_bytes, union_tables
from labelgraph.schemas import STRING, require_columns, struct
from labelgraph.sources import ranges, stored
from labelgraph.sources.access import can_reach
from labelgraph.sources.compressed import (
    CODECS,
    can_decompress,
    decompress_files,
    is_compressed,
)
from labelgraph.sources.files import named_layout, require_records, file_suffix
from labelgraph.sources.listing import repartition_files
from labelgraph.sources.records import COMMA, TAB
from labelgraph.sources.stored import (
    to_exact_glob,
    current_folder,
    writer_with_success_marker,
    next_folder,
)

# RFC 4180 quoting, preserving whitespace and full timestamp precision.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Spark cannot split multiline CSV files, so exports are written as small files and large external
# files are read in byte ranges instead.
ROWS_PER_FILE = 500_000
# Suffixes of files that only Hadoop's codecs can decompress.
HADOOP_CODECS = (".deflate", ".lz4", ".snappy")


def write_delimited(df: DataFrame, path: str, sep: str = TAB) -> str:
    """Replace the export at `path` and return its output directory.

    Arrays, maps and structs are serialized as JSON.
    """
    nested_types = (ArrayType, MapType, StructType)
    serialized_df = df.withColumns(
        {
            field.name: to_json(field.name)
            for field in df.schema
            if isinstance(field.dataType, nested_types)
        }
    )
    folder = next_folder(df.sparkSession, path)
    writer = writer_with_success_marker(serialized_df).options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(folder, sep=sep, lineSep="\n")
    return folder


def read_export(
    spark: SparkSession, path: str, schema: StructType, sep: str = TAB
) -> DataFrame:
    """Read a `write_delimited` export. Values round-trip, except that empty strings become null."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(
        current_folder(spark, path), sep=sep, lineSep="\n", multiLine=True
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = COMMA,
    multi_line: bool = True,
    null_token: str = "",
    stream: DataStreamReader | None = None,
) -> DataFrame:
    """Read the columns in `schema` from external delimited files, matching them by header name.

    Extra columns and any column order are allowed, but all files must share the same header and
    line endings. A record with too few or too many fields is an error. Large files, compressed or
    not, are read in parallel in two passes; if values never contain line breaks, disable
    `multi_line` to read in a single pass. Pass a `stream` reader to read the files as a stream.
    """
    options = CSV_OPTIONS | {
        "sep": sep,
        "multiLine": multi_line,
        "nullValue": null_token,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "columnPruning": False,
    }
    if multi_line and not _has_crlf_line_endings(spark, path):
        # Line ending auto-detection would also rewrite carriage returns inside values.
        options["lineSep"] = "\n"
    raw_df = spark.read.options(**options).csv(path)
    require_columns(raw_df, struct(**dict.fromkeys(schema.names, STRING)), path)
    if stream:
        raw_df = (
            stream.schema(raw_df.schema).options(**options).csv(to_exact_glob(path))
        )
    elif multi_line and estimate_size_bytes(raw_df) > ranges.LARGEST_UNSPLIT_FILE:
        raw_df = _split_large_files(raw_df, path, schema.names, sep, null_token)
    return raw_df.select(
        [col(f"`{field.name}`").cast(field.dataType) for field in schema]
    )


def _split_large_files(
    raw_df: DataFrame, path: str, column_names: list[str], sep: str, null_token: str
) -> DataFrame:
    """Read the given columns, using byte ranges for large files and `raw_df` for the rest."""
    spark = raw_df.sparkSession
    files = (
        spark.read.format("binaryFile").load(path).drop("content", "modificationTime")
    )
    has_partition_columns = files.columns != ["path", "length"]
    if has_partition_columns or not can_reach(stored.qualify_path(spark, path)):
        return raw_df
    spark_only_suffixes = (
        HADOOP_CODECS if can_decompress(spark) else (*HADOOP_CODECS, *CODECS)
    )

    def should_split(name_column: str, size_column: str) -> Column:
        is_large = col(size_column) > ranges.LARGEST_UNSPLIT_FILE
        return is_large & ~file_suffix(col(name_column)).isin(*spark_only_suffixes)

    large_files = files.filter(should_split("path", "length")).selectExpr(
        "xxhash64(path) AS file_id", "substring_index(path, '/', -1) AS file_name", "*"
    )
    has_codec = is_compressed(col("file_name"))
    uncompressed = repartition_files(large_files.filter(~has_codec))
    compressed = repartition_files(large_files.filter(has_codec))
    listings = (
        [uncompressed, decompress_files(compressed.files)]
        if compressed.n_bytes
        else [uncompressed]
    )
    layout = named_layout(
        {f"_c{i}": name for i, name in enumerate(column_names)}, ragged=False
    )
    parsed_dfs = (
        ranges.read_in_ranges(listing, layout, sep)
        for listing in listings
        if listing.n_bytes
    )
    values = [nullif(column, lit(null_token)) for column in layout.columns]
    split_dfs = (
        require_records(df).select(values).toDF(*column_names) for df in parsed_dfs
    )
    unsplit_df = raw_df.filter(
        ~should_split("_metadata.file_name", "_metadata.file_size")
    )
    return union_tables(
        [unsplit_df.select([f"`{name}`" for name in column_names]), *split_dfs]
    )


def _has_crlf_line_endings(spark: SparkSession, path: str) -> bool:
    return any(
        line.value.endswith("\r")
        for line in spark.read.text(path, lineSep="\n").head(1)
    )


def read_graph_file(
    spark: SparkSession,
    path: str,
    graph_name: str,
    drug_column: str = "drug",
    disease_column: str = "disease",
    sep: str = COMMA,
) -> DataFrame:
    """Read the edges of an external knowledge graph into the `graph_edges` schema."""
    schema = struct(**{drug_column: STRING, disease_column: STRING})
    edges_df = read_delimited(spark, path, schema, sep, multi_line=False)
    return edges_df.toDF("drug", "disease").select(
        lit(graph_name).alias("graph_name"), "*"
    )
