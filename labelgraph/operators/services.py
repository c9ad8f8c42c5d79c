"""Name search and ID normalization through remote JSON services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    nvl2,
    posexplode_outer,
    size,
    try_element_at,
    when,
)

from labelgraph.functions.replies import (
    is_json_object,
    json_elements,
    json_field,
    json_members,
    json_string,
    parse_strict_json,
)
from labelgraph.operators import questions
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.linking import rerank_links, verify_links, with_link_status
from labelgraph.operators.lookup import MAX_CANDIDATES
from labelgraph.operators.ordering import top_k_per_key
from labelgraph.runtime import materialize
from labelgraph.schemas import NAME_KEY

FIRST_HIT = ("curie AS first_id", "label AS first_label")


def parse_lookup_responses(df: DataFrame, response_col: str = "response") -> DataFrame:
    """Explode each search response into one `rank, status, curie, label` row per candidate.

    An empty array yields one `no_match` row, and anything other than an array of objects yields
    one `error` row. Both have rank 0.
    """
    other_cols = [name for name in df.columns if name != response_col]
    response = parse_strict_json(df.sparkSession, response_col)
    parsed = df.select(*other_cols, json_elements(response).alias("_hits"))
    hits = when(forall("_hits", is_json_object), col("_hits"))
    validated = parsed.withColumn("_hits", hits)
    status = when(col("_hits").isNull(), "error").when(size("_hits") == 0, "no_match")
    ranked = validated.select(
        *other_cols,
        status.otherwise("ok").alias("status"),
        posexplode_outer("_hits").alias("_pos", "_hit"),
    )
    return ranked.select(
        *other_cols,
        coalesce(col("_pos") + 1, lit(0)).alias("rank"),
        "status",
        json_string(json_field("_hit", "curie")).alias("curie"),
        json_string(json_field("_hit", "label")).alias("label"),
    )


def parse_normalizer_responses(
    df: DataFrame, curie_col: str = "curie", response_col: str = "response"
) -> DataFrame:
    """Replace each CURIE's normalizer response with `status, canonical_id, canonical_label`.

    The status is `error` if the response is not a JSON object, and `no_match` if it has no
    canonical ID for the CURIE.
    """
    other_cols = [name for name in df.columns if name != response_col]
    response = parse_strict_json(df.sparkSession, response_col)
    parsed = df.select(*other_cols, json_members(response).alias("_entries"))
    entry = try_element_at("_entries", curie_col)
    identifier = json_string(json_field(entry, "id.identifier"))
    label = json_string(json_field(entry, "id.label"))
    status = when(col("_entries").isNull(), "error").when(
        identifier.isNull(), "no_match"
    )
    return parsed.select(
        *other_cols,
        status.otherwise("ok").alias("status"),
        identifier.alias("canonical_id"),
        when(identifier.isNotNull(), label).alias("canonical_label"),
    )


def _top_complete_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per name that have both an ID and a label, with ranks renumbered."""
    complete = hits.dropna(subset=["curie", "label"]).withColumnRenamed("rank", "place")
    return top_k_per_key(complete, NAME_KEY, ["place"], k).select(
        *NAME_KEY, "rank", "curie", "label"
    )


def _verify_and_rerank(
    responses: DataFrame,
    outcomes: DataFrame,
    services: Responder,
    model: Responder,
    k: int,
) -> DataFrame:
    first_hits = _top_complete_hits(parse_lookup_responses(responses), 1).selectExpr(
        *NAME_KEY, *FIRST_HIT
    )
    verified = materialize(
        verify_links(outcomes.join(first_hits, NAME_KEY, "left"), model), "verified"
    )
    unverified = responses.join(
        verified.filter("NOT verified AND first_id IS NOT NULL"), NAME_KEY, "semi"
    )
    search_results = services.ask(
        unverified, questions.build_entity_type_question("search", "name")
    )
    hits = json_elements(parse_strict_json(responses.sparkSession, "answer"))
    with_fallback = search_results.select(
        *NAME_KEY, nvl2(hits, "answer", "response").alias("response")
    )
    return rerank_links(
        verified, _top_complete_hits(parse_lookup_responses(with_fallback), k), model
    )


def fetch_equivalences(ids: DataFrame, services: Responder) -> DataFrame:
    """Fetch the `equivalences` table from the service for a single-column DataFrame of IDs."""
    question = questions.build_task_question("normalize", "curie")._replace(
        repeats=False
    )
    responses = services.ask(ids.toDF("curie").distinct(), question, "response")
    return parse_normalizer_responses(responses).drop("status")


def link_through_services(
    names: DataFrame,
    services: Responder,
    model: Responder | None = None,
    k: int = MAX_CANDIDATES,
) -> DataFrame:
    """Link distinct cleaned names using remote services instead of the lexicon and equivalences.

    The `lookup_*` tasks run a prefix search. Without a `model`, the top hit is accepted as is.
    With one, the top labeled hit is verified and reranked as in `link_entities`, using `k`
    candidates from the `search_*` tasks, or from the lookup if those return no list. `status` also
    reports failed calls, which are retried on a later run.
    """
    lookup_results = services.ask(
        names, questions.build_entity_type_question("lookup", "name"), "response"
    )
    responses = materialize(lookup_results, "lookups")
    first_hits = parse_lookup_responses(responses).filter("rank <= 1")
    first_hits = first_hits.selectExpr(
        *NAME_KEY, *FIRST_HIT, "status = 'error' AS lookup_failed"
    )
    if model is None:
        chosen = first_hits.withColumns(
            {"verified": lit(False), "chosen_id": col("first_id")}
        )
    else:
        chosen = _verify_and_rerank(
            responses, first_hits.select(*NAME_KEY, "lookup_failed"), services, model, k
        )
    chosen = materialize(chosen, "chosen")

    question = questions.build_task_question(
        "normalize", "chosen_id", curie="chosen_id"
    )
    normalized = parse_normalizer_responses(
        services.ask(chosen, question, "response"), "chosen_id"
    )
    links = normalized.withColumnsRenamed(
        {
            "canonical_id": "final_id",
            "canonical_label": "final_label",
            "status": "normalizer",
        }
    )
    status = (
        when(col("lookup_failed"), "lookup_failed")
        .when(
            col("chosen_id").isNotNull() & (col("normalizer") == "error"),
            "normalize_failed",
        )
        .otherwise(col("status"))
    )
    return (
        with_link_status(links)
        .withColumn("status", status)
        .drop("lookup_failed", "normalizer")
    )
