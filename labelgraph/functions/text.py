"""Normalization, tokenization and formatting of names and passages."""

from __future__ import annotations

from string import Formatter, ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    concat,
    contains,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    sha2,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from labelgraph.functions import ColumnOrName, as_column

ASCII_WHITESPACE = " \t\n\v\f\r"
UNICODE_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

ASCII_WHITESPACE_PATTERN = r"\s+"
UNICODE_WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"
MARKUP_TAG_PATTERN = r"<[^>]++>"

# List the characters explicitly: Java matches character ranges many times slower in parallel tasks.
INVALID_NAME_CHARS_PATTERN = f"[^{ascii_lowercase}{digits} ]+"


def has_text(text: ColumnOrName) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def sha256_hex(text: ColumnOrName) -> Column:
    """Return the text's lowercase hex SHA-256, used as the key for its logged responses."""
    return sha2(text, 256)


def strip_ascii(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace, including line breaks."""
    return btrim(text, lit(ASCII_WHITESPACE))


def strip_unicode(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(UNICODE_WHITESPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to one space and trim. Other whitespace is kept."""
    return F.trim(regexp_replace(text, ASCII_WHITESPACE_PATTERN, " "))


def normalize_unicode_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to one space and trim."""
    return F.trim(regexp_replace(text, UNICODE_WHITESPACE_PATTERN, " "))


def strip_markup(text: ColumnOrName) -> Column:
    """Replace each tag with a space and normalize whitespace. Entities are not decoded."""
    # No tag starts after the last '>'. Searching there would scan to the end for every '<'.
    tail = substring_index(text, ">", -1)
    head = F.left(text, length(text) - length(tail))
    return normalize_unicode_whitespace(
        concat(regexp_replace(head, MARKUP_TAG_PATTERN, " "), tail)
    )


def clean_name(
    name: ColumnOrName, pattern: str = INVALID_NAME_CHARS_PATTERN, trim: bool = True
) -> Column:
    """Lowercase a name for lookup. By default, keep only a-z, digits and spaces, then trim."""
    cleaned = regexp_replace(lower(name), pattern, "")
    return F.trim(cleaned) if trim else cleaned


def split_words(cleaned_name: ColumnOrName) -> Column:
    """Split a cleaned name into words, preserving their order."""
    return array_remove(split(cleaned_name, " "), "")


def word_set(cleaned_name: ColumnOrName) -> Column:
    """Return the distinct words of a cleaned name."""
    return array_distinct(split_words(cleaned_name))


def text_words(text: ColumnOrName) -> Column:
    """Tokenize free text into cleaned words, splitting on any Unicode whitespace."""
    return split_words(
        clean_name(regexp_replace(text, UNICODE_WHITESPACE_PATTERN, " "))
    )


def edit_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Levenshtein distance, using the length difference as a substring fast path."""
    is_substring = contains(left, right) | contains(right, left)
    length_diff = F.abs(length(left) - length(right))
    return when(is_substring, length_diff).otherwise(levenshtein(left, right))


def parse_name_set(text: ColumnOrName) -> Column:
    """Parse a set or list literal, such as `{'B', 'A'}`, into a sorted array of distinct names."""
    text = as_column(text)
    stripped = when(text == "set()", "").otherwise(translate(text, "{}[]'", ""))
    names = array_remove(transform(split(stripped, ","), lambda name: F.trim(name)), "")
    return sort_array(array_distinct(names))


def format_names(names: ColumnOrName) -> Column:
    """Format an array of names as `[A, B]`."""
    return concat(lit("["), array_join(names, ", "), lit("]"))


def render_template(template: str, **values: ColumnOrName) -> Column:
    """Fill a template's `{placeholders}` from `values`, falling back to same-named columns."""
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if placeholder:
            parts.append(as_column(values.get(placeholder, placeholder)).cast("string"))
    return concat(*parts)
