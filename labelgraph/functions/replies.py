"""Strict parsing of model and service responses."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    is_variant_null,
    lit,
    lower,
    md5,
    regexp_replace,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from labelgraph.functions import ColumnOrName, as_column
from labelgraph.functions.text import strip_ascii

CODE_FENCE = r"\A```json|```\z"
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_verdict(reply: ColumnOrName) -> Column:
    """Parse `TRUE` or `FALSE`, ignoring case. Anything else, including `yes` and `1`, is null."""
    normalized = lower(strip_ascii(as_column(reply).cast("string")))
    return when(normalized == "true", True).when(normalized == "false", False)


def strip_code_fence(reply: ColumnOrName) -> Column:
    """Remove the Markdown code fence that models often wrap around JSON."""
    return regexp_replace(strip_ascii(reply), CODE_FENCE, "")


def parse_strict_json(spark: SparkSession, text: ColumnOrName) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value.

    Spark ignores trailing content after the first value. To detect it, the text is parsed as the
    first element of an array, followed by a sentinel that is reached only if there is no trailing
    content. The sentinel is the text's own hash, so the text cannot contain it.

    Duplicate keys resolve to the last value. Spark supports this only through a session config,
    which this function enables unless the caller has already set it.
    """
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, True)
    sentinel = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    validated = F.filter(
        array(json_elements(wrapped)),
        lambda pair: (size(pair) == 2) & (get(pair, 1).cast("string") == sentinel),
    )
    return get(get(validated, 0), 0)


def json_field(value: ColumnOrName, path: str) -> Column:
    """Return the JSON field at a dotted path as a variant, or null if it is missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def json_elements(value: ColumnOrName) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return as_column(value).try_cast("array<variant>")


def json_members(value: ColumnOrName) -> Column:
    """Return the members of a JSON object as a map, or null for any other type."""
    return as_column(value).try_cast("map<string, variant>")


def json_string(value: ColumnOrName) -> Column:
    """Return the value of a JSON string, or null for any other type, including numbers."""
    return when(schema_of_variant(value) == "STRING", as_column(value).cast("string"))


def is_json_object(value: ColumnOrName) -> Column:
    """Check whether a value is a JSON object. Never returns null."""
    return json_members(value).isNotNull()


def is_json_absent(value: ColumnOrName) -> Column:
    """Check whether a value is missing or JSON null. Never returns null."""
    return as_column(value).isNull() | is_variant_null(value)


def is_optional_json_string(value: ColumnOrName) -> Column:
    """Check whether a value is a JSON string, JSON null or missing. Never returns null."""
    return as_column(value).isNull() | schema_of_variant(value).isin("STRING", "VOID")
