"""Pipeline that turns previously extracted passages into linked pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    substring_index,
    when,
    xxhash64,
)

from labelgraph.operators.call_log import replies_hash
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.linking import link_entities, link_mentions
from labelgraph.operators.lookup import MAX_CANDIDATES, get_distinct_names
from labelgraph.operators.mentions import extract_mentions
from labelgraph.operators.search import Searcher, search_for_linking
from labelgraph.operators.services import link_through_services
from labelgraph.plans.steps import Build, IncrementalTransform, Step
from labelgraph.schemas import (
    ENTITY_TYPES,
    NAME_KEY,
    PAIR_KEY,
    RELATION_PAIR_KEY,
    RELATIONS,
)
from labelgraph.sources.folders import Inputs, Outputs

# Entity linking tasks for the model (mapped to their entity type) and for the remote services.
JUDGING_TASKS = {
    f"{verb}_{entity_type}": entity_type
    for verb in ("verify", "choose")
    for entity_type in ENTITY_TYPES
}
SERVICE_TASKS = (
    "lookup_drug",
    "lookup_disease",
    "search_drug",
    "search_disease",
    "normalize",
)
# Marker column, present when the saved links came from the remote services.
THROUGH_SERVICES = "through_services"


def create_links_step(
    inputs: Inputs,
    model: Responder,
    max_candidates: int = MAX_CANDIDATES,
    services: Responder | None = None,
    searcher: Searcher = search_for_linking,
) -> Step:
    """Create the step that links each distinct drug and disease name in the saved mentions once.

    The step searches `lexicon` and normalizes ids with `equivalences`. Incremental runs link only
    names that are new or have new replies. With `services`, search and normalization run remotely.
    """

    def get_entity_names(mentions: DataFrame) -> DataFrame:
        return get_distinct_names(mentions, drug="drug_name", disease="disease_name")

    def link_locally(names: DataFrame) -> DataFrame:
        lookup_tables = inputs["lexicon"], inputs["equivalences"]
        return link_entities(
            names, *lookup_tables, model, max_candidates, searcher=searcher
        )

    def link_remotely(mentions: DataFrame) -> DataFrame:
        links = link_through_services(
            get_entity_names(mentions), services, model, max_candidates
        )
        return links.withColumn(THROUGH_SERVICES, lit(True))

    responder_tasks = {model: list(JUDGING_TASKS)}
    if services is not None:
        responder_tasks[services] = [*responder_tasks.get(services, []), *SERVICE_TASKS]
        return Step("links", link_remotely, ["mentions"], asks=responder_tasks)
    transform = IncrementalTransform(
        lambda df: _with_replies_hash(get_entity_names(df), model),
        [*NAME_KEY, "replies"],
        link_locally,
    )
    input_paths = [inputs.path("lexicon"), inputs.path("equivalences")]
    return Step("links", transform, ["mentions"], input_paths, asks=responder_tasks)


def _with_replies_hash(names: DataFrame, model: Responder) -> DataFrame:
    """Add a `replies` column that hashes all of the model's linking replies for each name."""
    type_cases = (
        when(col("task") == model.logged_as(t), entity_type)
        for t, entity_type in JUDGING_TASKS.items()
    )
    key_columns = {
        "entity_type": coalesce(*type_cases),
        "name": substring_index("request", "|", 1),
    }
    replies = (
        model.given_replies().withColumns(key_columns).filter("entity_type IS NOT NULL")
    )
    hashes = replies.groupBy(NAME_KEY).agg(replies_hash().alias("replies"))
    return names.join(hashes, NAME_KEY, "left").withColumn(
        "replies", xxhash64("replies")
    )


def count_pairs(mentions: DataFrame, links: DataFrame) -> DataFrame:
    """Return the first passage id and the mention count for each relation and linked pair."""
    linked = link_mentions(mentions, links).dropna(subset=PAIR_KEY)
    return linked.groupBy(*RELATION_PAIR_KEY).agg(
        F.min("passage_id").alias("passage_id"), count("*").alias("n_mentions")
    )


def create_pair_build(inputs: Inputs, outputs: Outputs, model: Responder) -> Build:
    """Create the build that derives `mentions`, `links` and `pairs` from the `passages` table."""

    def build_mentions() -> DataFrame:
        return extract_mentions(inputs["passages"], model).drop("text", "mined_at")

    steps = [
        Step(
            "mentions",
            build_mentions,
            reads=[inputs.path("passages")],
            asks={model: RELATIONS},
        ),
        create_links_step(inputs, model),
        Step("pairs", count_pairs, ["mentions", "links"]),
    ]
    return Build(outputs, steps)
