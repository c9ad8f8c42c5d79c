"""Clinical qualifiers of an indication, such as patient type, stage and co-medication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    map_values,
    posexplode,
    when,
)

from labelgraph.functions.replies import (
    is_json_absent,
    is_json_object,
    is_optional_json_string,
    json_elements,
    json_field,
    json_members,
    parse_strict_json,
    strip_code_fence,
)
from labelgraph.functions.text import sha256_hex
from labelgraph.operators import questions
from labelgraph.operators.cleaning import drop_missing
from labelgraph.operators.enrichment import Responder

ENTRIES_SCHEMA = (
    "array<struct<drug: string, disease: string, context: array<map<string, string>>>>"
)


def with_request_key(passages: DataFrame) -> DataFrame:
    """Drop passages without text and add `request_key`, the SHA-256 hash of the text."""
    return drop_missing(passages, "text").withColumn("request_key", sha256_hex("text"))


def extract_context(
    df: DataFrame, model: Responder, request_key: Column | str | None = None
) -> DataFrame:
    """Add `context`: the model's unparsed description of the indications in each row's `text`."""
    request_key = questions.passage_key() if request_key is None else request_key
    return model.ask(
        df, questions.build_task_question(questions.CONTEXT, request_key), "context"
    )


def _is_qualifier_set(value: Column) -> Column:
    return forall(map_values(json_members(value)), is_optional_json_string)


def _is_entry(entry: Column) -> Column:
    context = json_field(entry, "context")
    return (
        is_json_object(entry)
        & is_optional_json_string(json_field(entry, "drug"))
        & is_optional_json_string(json_field(entry, "disease"))
        & (is_json_absent(context) | forall(json_elements(context), _is_qualifier_set))
    )


def parse_context(df: DataFrame, column: str = "context") -> DataFrame:
    """Parse a JSON array or single object, optionally in a code fence, into typed `entries`.

    If any part of the response does not match the schema, `entries` is null rather than coerced.
    """
    response_json = parse_strict_json(df.sparkSession, strip_code_fence(column))
    parsed = df.withColumn("entries", response_json)
    as_array = parsed.withColumn(
        "entries", coalesce(json_elements("entries"), array("entries"))
    )
    return as_array.withColumn(
        "entries",
        when(forall("entries", _is_entry), col("entries").try_cast(ENTRIES_SCHEMA)),
    )


def explode_context(df: DataFrame) -> DataFrame:
    """Explode parsed `entries` into one row per qualifier of each drug and disease."""
    other_cols = [name for name in df.columns if name != "entries"]
    return (
        df.select(*other_cols, posexplode("entries").alias("entry_pos", "entry"))
        .select("*", posexplode("entry.context").alias("context_pos", "qualifiers"))
        .select("*", explode("qualifiers").alias("qualifier", "value"))
        .select(
            *other_cols,
            "entry_pos",
            "context_pos",
            "qualifier",
            "entry.drug",
            "entry.disease",
            "value",
        )
    )
