"""Export requests and read results for offline batch inference as JSON Lines files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    length,
    lit,
    struct,
    try_variant_get,
    when,
)

from labelgraph.functions import prevent_filter_pushdown
from labelgraph.functions.replies import (
    is_json_absent,
    json_field,
    json_string,
    parse_strict_json,
)
from labelgraph.functions.text import strip_ascii
from labelgraph.sources.stored import (
    MissingTableError,
    current_folder,
    finished_versions,
    writer_with_success_marker,
    next_folder,
)

REQUESTS_PER_FILE = 1000

PARTS_TYPE = "array<struct<text: string>>"
REQUEST_LINE_SCHEMA = f"key string, request struct<contents: array<struct<role: string, parts: {PARTS_TYPE}>>>"


def export_requests(
    requests_df: DataFrame, path: str, batch_size: int = REQUESTS_PER_FILE
) -> str:
    """Replace the request files at `path` with one keyed user turn per `request_key, prompt` row.

    Returns the directory containing the files to submit.
    """
    parts = array(struct(col("prompt").alias("text")))
    user_turn = struct(lit("user").alias("role"), parts.alias("parts"))
    lines_df = requests_df.select(
        col("request_key").alias("key"),
        struct(array(user_turn).alias("contents")).alias("request"),
    )
    folder = next_folder(requests_df.sparkSession, path)
    writer_with_success_marker(lines_df).option("maxRecordsPerFile", batch_size).json(
        folder
    )
    return folder


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported requests, with each request's source file name in `batch`."""
    lines_df = spark.read.schema(REQUEST_LINE_SCHEMA).json(
        current_folder(spark, path), mode="FAILFAST"
    )
    return lines_df.selectExpr(
        "key AS request_key",
        "request.contents[0].parts[0].text AS prompt",
        "_metadata.file_name AS batch",
    )


def read_exported_keys(spark: SparkSession, path: str) -> DataFrame:
    """Read the request keys from every committed export version at `path`."""
    folders = [version.folder for version in finished_versions(spark, path)]
    if not folders:
        raise MissingTableError(f"no requests were exported to {path}")
    return spark.read.schema("key string").json(folders, mode="FAILFAST")


def _response_text(response: Column) -> Column:
    """Concatenate the first candidate's text parts, falling back to the full response as text."""
    parts = try_variant_get(response, "$.candidates[0].content.parts", PARTS_TYPE)
    return coalesce(array_join(parts["text"], ""), response.cast("string"))


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines results, returning each raw `line`, a `readable` flag and the parsed fields.

    A result identifies its request by `key` or `request` and has a `response`, `error` or `status`;
    `reply_id` is optional. A result is `ok` if it has no error and either its status is `ok`, or it
    has a response but no status. Blank lines are skipped.
    """
    lines_df = spark.read.text(folder).filter(strip_ascii("value") != "")
    parsed_df = lines_df.select(
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line"),
        prevent_filter_pushdown(parse_strict_json(spark, "value")).alias("json"),
    )
    key, request, status, response, error, reply_id = (
        json_field("json", name)
        for name in ("key", "request", "status", "response", "error", "reply_id")
    )
    request = coalesce(json_string(key), json_string(request))
    status = json_string(status)
    has_response = ~is_json_absent(response)
    has_error = ~is_json_absent(error)
    is_ok = ~has_error & when(length(status) > 0, status == "ok").otherwise(
        has_response
    )
    return parsed_df.select(
        "file_name",
        "line",
        (request.isNotNull() & (status.isNotNull() | has_response | has_error)).alias(
            "readable"
        ),
        reply_id.try_cast("long").alias("reply_id"),
        request.alias("request"),
        when(is_ok, "ok").otherwise("error").alias("status"),
        coalesce(_response_text(response), error.cast("string")).alias("response"),
    )


def add_rejection_reason(rejected_df: DataFrame) -> DataFrame:
    """Label each rejected result line with a `reason`: `unreadable` or `unknown_key`."""
    reason = when(col("readable"), "unknown_key").otherwise("unreadable")
    return rejected_df.select("file_name", "line", reason.alias("reason"))
