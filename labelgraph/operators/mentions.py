"""Extract disease mentions from passages using an LLM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    upper,
    when,
)

from labelgraph.functions import prevent_filter_pushdown
from labelgraph.functions.text import has_text, strip_unicode
from labelgraph.operators import questions
from labelgraph.operators.call_log import succeeded
from labelgraph.operators.cleaning import (
    EXTRACTION_ERROR,
    clean_terms,
    drop_sentinels,
    is_term,
)
from labelgraph.operators.counts import count_outcomes
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.joins import union_tables
from labelgraph.operators.lookup import get_distinct_names
from labelgraph.schemas import CONTRAINDICATION, RELATIONS

PREVENTATIVE_TAG = " (PREVENTATIVE)"

# Uppercase sentinel values in a bracketed list that are not disease names.
LIST_MARKERS = ("", "NONE", "NON-THERAPEUTIC", "LLM INGEST RETURNED ERROR")


def _split_disease_list(column: str) -> Column:
    return split(column, r"\|")


def is_answered() -> Column:
    """Check that `disease_list` is neither null nor the error sentinel. Never evaluates to null."""
    return coalesce("disease_list", lit(EXTRACTION_ERROR)) != EXTRACTION_ERROR


def extract_disease_lists(passages: DataFrame, model: Responder) -> DataFrame:
    """Add the model's raw `disease_list`. Passages without text are not sent to the model."""
    return model.ask(passages, questions.diseases(), "disease_list")


def explode_mentions(df: DataFrame, column: str = "disease_list") -> DataFrame:
    """Explode a pipe-separated list into one row per item, with `pos` and the raw `disease_name`.

    Lists that are null, the error sentinel or the string `None` produce no rows.
    """
    valid_df = drop_sentinels(df, column, [EXTRACTION_ERROR]).filter(
        strip_unicode(column) != "None"
    )
    return valid_df.select(
        "*", posexplode(_split_disease_list(column)).alias("pos", "disease_name")
    ).drop(column)


def parse_mentions(disease_lists: DataFrame) -> DataFrame:
    """Parse each `disease_list` into one row per disease, with its cleaned name."""
    return clean_terms(explode_mentions(disease_lists), "disease_name")


def extract_mentions(passages: DataFrame, model: Responder) -> DataFrame:
    """Return one row per disease mention that the model extracts from each passage."""
    return parse_mentions(extract_disease_lists(passages, model))


def with_extraction_outcome(disease_lists: DataFrame) -> DataFrame:
    """Add each passage's `n_mentions` and its `outcome`: missing, failed, none or found."""
    n_mentions = array_size(F.filter(_split_disease_list("disease_list"), is_term))
    outcome = (
        when(~has_text("text"), "missing")
        .when(~is_answered(), "failed")
        .when(col("n_mentions") > 0, "found")
        .otherwise("none")
    )
    return disease_lists.withColumn(
        "n_mentions", coalesce(n_mentions, lit(0))
    ).withColumn("outcome", outcome)


def count_extraction_outcomes(passages: DataFrame, model: Responder) -> DataFrame:
    """Count passages by extraction outcome for each source and relation."""
    return count_outcomes(
        with_extraction_outcome(extract_disease_lists(passages, model)),
        ["source", "relation"],
        ["missing", "failed", "none", "found"],
        total="n_passages",
        n_mentions=F.sum("n_mentions"),
    )


def explode_list_literal(
    df: DataFrame, column: str, separator: Column | str = ","
) -> DataFrame:
    """Explode a list literal like `['a', 'b (preventative)']` into one uppercase `item` per row.

    The preventative tag becomes a flag. The separator is a single punctuation character and also
    splits any name that contains it, which is why the builds request pipes rather than commas.
    """
    items = split(
        regexp_replace(column, r"[\[\]']", ""), concat(lit("\\"), lit(separator))
    )
    cleaned_item = replace(upper(strip_unicode("item")), lit(" \n"))
    return (
        df.select("*", posexplode(items).alias("pos", "item"))
        .withColumn("item", prevent_filter_pushdown(cleaned_item))
        .withColumn("preventative", col("item").contains(PREVENTATIVE_TAG))
        .withColumn("item", replace("item", lit(PREVENTATIVE_TAG)))
        .filter(~col("item").isin(*LIST_MARKERS))
    )


def extract_list_items(passages: DataFrame, model: Responder) -> DataFrame:
    """Extract each passage's `source_list` and explode it into uppercase items for top-hit lists.

    Responses are bracketed lists for EU passages and contraindications, otherwise pipe-separated.
    """
    is_bracketed = (col("source") == "EMA") | (col("relation") == CONTRAINDICATION)
    responses = model.ask(
        passages, questions.build_disease_list_question(is_bracketed), "source_list"
    )
    return explode_list_literal(
        responses, "source_list", when(is_bracketed, ",").otherwise("|")
    )


def get_names_to_link(passages: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return the distinct cleaned names of the drugs in `passages` and diseases in `call_log`."""
    responses = call_log.filter(succeeded() & col("task").isin(*RELATIONS))
    disease_names = responses.select(
        explode(_split_disease_list("response")).alias("disease_name")
    )
    all_names = union_tables([passages.select("drug_name"), disease_names])
    return get_distinct_names(all_names, drug="drug_name", disease="disease_name")
