"""Filtering of invalid rows and standardization of column names across lists."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, split

from labelgraph.functions import prevent_filter_pushdown
from labelgraph.functions.identifiers import PAIR_SEPARATOR, pair_key
from labelgraph.functions.text import (
    INVALID_NAME_CHARS_PATTERN,
    clean_name,
    format_names,
    has_text,
    parse_name_set,
)
from labelgraph.schemas import SchemaError

EXTRACTION_ERROR = "LLM EXTRACTION ERROR"

# Sentinel values that indicate a failure or an empty result rather than a disease.
STOP_TERMS = (EXTRACTION_ERROR, "ERROR", "None", "None ", "none", "")

# Column name prefix of a row index that was exported to a spreadsheet.
SAVED_INDEX_PREFIX = "Unnamed"


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows in which any of the columns is null or empty."""
    for column in columns:
        df = df.filter(has_text(column))
    return df


def drop_sentinels(df: DataFrame, column: str, sentinels: Collection[str]) -> DataFrame:
    """Drop rows where `column` exactly matches a sentinel value. Nulls are kept."""
    return df.filter(col(column).isNull() | ~col(column).isin(*sentinels))


def is_term(item: Column) -> Column:
    """Check whether `clean_terms` would keep the item with its default arguments."""
    return ~item.isin(*STOP_TERMS) & ~clean_name(item).isin(*STOP_TERMS)


def clean_terms(
    df: DataFrame,
    column: str,
    stop_terms: Collection[str] = STOP_TERMS,
    pattern: str = INVALID_NAME_CHARS_PATTERN,
    trim: bool = True,
) -> DataFrame:
    """Drop nulls and stop terms, then lowercase the column and remove matches of `pattern`.

    With `trim`, also trim the terms and reapply the stop term filter after cleaning.
    """
    is_valid = ~col(column).isin(*stop_terms)
    cleaned = prevent_filter_pushdown(clean_name(column, pattern, trim))
    terms = df.filter(is_valid).withColumn(column, cleaned)
    return terms.filter(is_valid) if trim else terms


def conform_columns(
    df: DataFrame, renames: Mapping[str, str], keep: Sequence[str] | None = None
) -> DataFrame:
    """Rename the columns that are present, drop saved row indexes and select `keep`, if given."""
    index_columns = [name for name in df.columns if name.startswith(SAVED_INDEX_PREFIX)]
    conformed = df.drop(*index_columns).withColumnsRenamed(dict(renames))
    if keep is None:
        return conformed
    missing = [name for name in keep if name not in conformed.columns]
    if missing:
        raise SchemaError(f"the list has no column for {', '.join(missing)}")
    return conformed.select(*keep)


def with_pair_key(
    df: DataFrame, left: str = "drug_id", right: str = "disease_id"
) -> DataFrame:
    """Add `pair_key`, a composite of the two identifiers, for tools that require a single key."""
    return df.withColumn("pair_key", pair_key(left, right))


def split_pair_key(
    df: DataFrame,
    column: str = "pair_key",
    left: str = "drug_id",
    right: str = "disease_id",
) -> DataFrame:
    """Split a composite pair key into its two identifier columns."""
    key_parts = split(column, f"[{PAIR_SEPARATOR}]", 2)
    return df.withColumns({left: get(key_parts, 0), right: get(key_parts, 1)})


def deduplicate_ingredient_sets(df: DataFrame, column: str = "drug_name") -> DataFrame:
    """Return one row per distinct ingredient set, with a canonical `spelling`."""
    spellings = df.filter(col(column).isNotNull()).groupBy(column).count()
    ingredient_sets = spellings.groupBy(
        parse_name_set(column).alias("ingredients")
    ).agg(count("*").alias("n_spellings"), F.sum("count").alias("n_passages"))
    return ingredient_sets.select(format_names("ingredients").alias("spelling"), "*")
