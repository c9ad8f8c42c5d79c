"""Extract sections, ingredients and codes from US drug labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    sort_array,
    transform,
    upper,
    when,
)

from labelgraph.functions.text import (
    has_text,
    normalize_unicode_whitespace,
    normalize_whitespace,
)
from labelgraph.sources.files import OK, readable
from labelgraph.sources.labels import (
    CODES,
    INGREDIENT_NAMES,
    read_label_archives,
    sections,
)

# The sections to extract, with their LOINC codes.
SECTION_CODES = {
    "indications": "34067-9",
    "contraindications": "34070-3",
    "usage": "34068-7",
}
MINED_CODES = tuple(SECTION_CODES.values())


def _get_section(code: Column | str) -> Column:
    return get(F.filter("sections", lambda section: section["code"] == code), 0)


def _ingredient_set(names_col: str) -> Column:
    return sort_array(array_distinct(transform(names_col, upper)))


def mine_labels(archives: DataFrame, all_blocks: bool = False) -> DataFrame:
    """Extract each archive's status, ingredients and section text in a single parse.

    `drug_name` concatenates the sorted ingredients, giving each combination a canonical name. A
    section's text is its first text block; `all_blocks` also includes those of its subsections.
    """
    section_field = sections(MINED_CODES, " ", all_blocks)
    text_cols = {
        name: normalize_unicode_whitespace(_get_section(code)["text"])
        for name, code in SECTION_CODES.items()
    }
    return (
        read_label_archives(
            archives, ingredients=INGREDIENT_NAMES, sections=section_field
        )
        .withColumn("ingredients", _ingredient_set("ingredients"))
        .withColumn("drug_name", nullif(array_join("ingredients", ", "), lit("")))
        .withColumns(text_cols)
        .drop("member", "n_bytes", "sections")
    )


def extract_ingredients(archives: DataFrame) -> DataFrame:
    """Return the sorted, upper-cased set of active moieties for each readable label."""
    labels = readable(read_label_archives(archives, names=INGREDIENT_NAMES))
    return labels.select("archive_id", _ingredient_set("names").alias("ingredients"))


def extract_sections(
    archives: DataFrame, codes: Sequence[str] = MINED_CODES, all_blocks: bool = False
) -> DataFrame:
    """Return the first matching section's metadata and text for each readable label and code."""
    labels = readable(
        read_label_archives(archives, sections=sections(codes, " ", all_blocks))
    )
    label_codes = labels.withColumn("code", explode(lit(list(codes))))
    return label_codes.withColumn("section", _get_section(col("code"))).select(
        "archive_id",
        "code",
        col("section").isNotNull().alias("found"),
        "section.section_id",
        "section.code_system",
        "section.display_name",
        "section.title",
        normalize_unicode_whitespace("section.text").alias("text"),
    )


def extract_section_text(
    archives: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Concatenate each coded section's text without separators: `C<sub>2</sub>` becomes `C2`."""
    labels = read_label_archives(archives, sections=sections(codes, ""))
    text = normalize_whitespace(coalesce("text", lit("")))
    exploded = labels.select("archive_id", inline("sections"))
    return exploded.select("archive_id", "code", text.alias("text"))


def count_codes(archives: DataFrame) -> DataFrame:
    """Count the occurrences of each code and the labels that contain it."""
    codes = read_label_archives(archives, codes=CODES).select(
        sort_array("codes").alias("codes")
    )
    occurrences = codes.select("codes", posexplode("codes").alias("pos", "code"))
    is_first_in_label = ~col("code").eqNullSafe(get("codes", col("pos") - 1))
    return occurrences.groupBy("code").agg(
        count("*").alias("n_occurrences"), count_if(is_first_in_label).alias("n_labels")
    )


def get_section_outcomes(mined_labels: DataFrame) -> DataFrame:
    """Return one row per archive and section, with an `outcome` of found, missing or failed."""
    section_texts = mined_labels.unpivot(
        "status", list(SECTION_CODES), "section", "text"
    )
    outcome = when(col("status") != OK, "failed").when(has_text("text"), "found")
    return section_texts.select(
        "section", outcome.otherwise("missing").alias("outcome")
    )
