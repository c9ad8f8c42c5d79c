"""Entity linking and identifier normalization jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, substring_index

from labelgraph.functions.identifiers import is_curie
from labelgraph.operators import (
    identifiers,
    linking,
    lookup,
    mentions,
    search,
    services,
    spelling,
)
from labelgraph.operators.call_log import get_latest_answers
from labelgraph.operators.calling import Backend, CallPolicy
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.merging import filter_linked_edges
from labelgraph.runtime import materialize, side_by_side
from labelgraph.schemas import CONTRAINDICATION, DRUG, INDICATION, NAME_KEY
from labelgraph.sources.folders import Inputs, Outputs

TOP_HIT_COLUMNS = (
    "drug_name",
    "drug_id",
    "drug_label",
    "disease_name",
    "disease_id",
    "disease_label",
)


def _get_names(inputs: Inputs) -> DataFrame:
    return mentions.get_names_to_link(inputs["passages"], inputs["replies"])


def _build_links(
    inputs: Inputs, model: Responder | None = None, **options
) -> DataFrame:
    model = model or Responder(inputs["replies"])
    tables = inputs["lexicon"], inputs["equivalences"]
    return linking.link_entities(_get_names(inputs), *tables, model, **options)


def lookup_candidates(
    spark: SparkSession, data_dir: str, k: int = lookup.MAX_CANDIDATES
) -> DataFrame:
    """Rank up to `k` candidate identifiers for every drug and disease name."""
    inputs = Inputs(spark, data_dir)
    return search.candidates(_get_names(inputs), inputs["lexicon"], k).drop(
        "match_kind"
    )


def bounded_candidates(
    spark: SparkSession, data_dir: str, k: int = lookup.MAX_CANDIDATES
) -> DataFrame:
    """Run `lookup_candidates` with early stopping, for lexicons with high-frequency tokens."""
    inputs = Inputs(spark, data_dir)
    return search.candidates(
        _get_names(inputs), inputs["lexicon"], k, bounded=True
    ).drop("match_kind")


def bounded_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `link_entities` with early stopping, ranking more candidates only for unverified hits."""
    return _build_links(Inputs(spark, data_dir), bounded=True)


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name to its top prefix-search hit, allowing an incomplete last token."""
    inputs = Inputs(spark, data_dir)
    return search.resolve_names(_get_names(inputs), inputs["lexicon"])


def candidate_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each name's candidates as a numbered list for the model prompt."""
    return lookup.format_candidates(lookup_candidates(spark, data_dir)).drop("curies")


def prefer_namespace(
    spark: SparkSession, data_dir: str, namespace: str = "RXCUI", k: int = 10
) -> DataFrame:
    """Select the best of each drug name's top `k` candidates, preferring those in `namespace`."""
    inputs = Inputs(spark, data_dir)
    names = lookup.get_distinct_names(inputs["passages"], drug="drug_name")
    drug_lexicon = inputs["lexicon"].filter(col("entity_type") == DRUG)
    return lookup.prefer_namespace(
        search.candidates(names, drug_lexicon, k), namespace
    ).drop("entity_type")


def misspelled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections from the lexicon for names that the search cannot resolve."""
    inputs = Inputs(spark, data_dir)
    unresolved = lookup.find_unmatched_names(_get_names(inputs), inputs["lexicon"])
    return spelling.suggest_spellings(unresolved, inputs["lexicon"])


def link_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Responder | None = None,
) -> DataFrame:
    """Link each name to a canonical identifier, verified by the model. Writes `links`."""
    return Outputs(spark, output_dir).save(
        "links", _build_links(Inputs(spark, data_dir), model)
    )


def link_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the linked drug and disease names and the failures at each stage."""
    return linking.count_link_outcomes(_build_links(Inputs(spark, data_dir)))


def link_through_services(
    spark: SparkSession,
    data_dir: str,
    backend: Backend,
    output_dir: str | None = None,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Link every name through remote search and normalization services.

    Writes `links` and appends to `replies`, so the next run retries only the failed calls.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    responder = Responder(inputs["replies"], backend, outputs.path("replies"), policy)
    return outputs.save(
        "links", services.link_through_services(_get_names(inputs), responder)
    )


def unresolved_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unresolved names for curation, prioritized by the number of affected passages."""
    inputs = Inputs(spark, data_dir)
    model = Responder(inputs["replies"])
    extracted = mentions.extract_mentions(inputs["passages"], model)
    extracted = materialize(
        extracted.select("passage_id", "drug_name", "disease_name"), "mentions"
    )
    names = lookup.get_distinct_names(
        extracted, drug="drug_name", disease="disease_name"
    )
    links = linking.link_entities(
        names, inputs["lexicon"], inputs["equivalences"], model
    )
    return linking.build_unresolved_worklist(extracted, links)


def _link_top_hits(
    inputs: Inputs, relation: str, model: Responder | None, *extra_columns: str
) -> DataFrame:
    passages = inputs["passages"].filter(col("relation") == relation)
    items = mentions.extract_list_items(passages, model or Responder(inputs["replies"]))
    items = items.selectExpr(
        "passage_id", "pos", "drug_name", "item AS disease_name", *extra_columns
    )
    return linking.link_top_hits(materialize(items, "items"), inputs["lexicon"])


def top_hit_indications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Responder | None = None,
) -> DataFrame:
    """Build indication rows cheaply from top lookup hits, dropping unresolved diseases.

    Writes `indications`, partitioned by regulator (`source`), and `unresolved_counts`.
    """
    rows = _link_top_hits(Inputs(spark, data_dir), INDICATION, model, "source")
    resolved = rows.filter("disease_id IS NOT NULL").select(
        "passage_id", "pos", "source", *TOP_HIT_COLUMNS
    )
    counts = rows.groupBy("source").agg(
        count("*").alias("n_items"),
        count_if(col("drug_id").isNull()).alias("n_unresolved_drugs"),
        count_if(col("disease_id").isNull()).alias("n_unresolved_diseases"),
    )
    outputs = Outputs(spark, output_dir)
    saved, _ = side_by_side(
        spark,
        lambda: outputs.save("indications", resolved, "source"),
        lambda: outputs.save("unresolved_counts", counts),
    )
    return saved


def top_hit_contraindications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Responder | None = None,
) -> DataFrame:
    """Build contraindication rows from top lookup hits, keeping failed lookups for repair.

    Writes `contraindications`, including each row's source text.
    """
    rows = _link_top_hits(
        Inputs(spark, data_dir), CONTRAINDICATION, model, "source_list", "text"
    )
    projected = rows.select(
        "passage_id", "pos", *TOP_HIT_COLUMNS, "source_list", "text"
    )
    return Outputs(spark, output_dir).save("contraindications", projected).drop("text")


def repair_unresolved(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retry failed lookups in the saved rows. Writes all rows as `repaired_rows`."""
    inputs = Inputs(spark, data_dir)
    repaired = linking.repair_unresolved(inputs["linked_rows"], inputs["lexicon"])
    columns = [
        f"{entity}_{suffix}"
        for entity in ("drug", "disease")
        for suffix in ("id", "label", "repaired")
    ]
    return (
        Outputs(spark, output_dir)
        .save("repaired_rows", repaired)
        .select("row_id", *columns)
    )


def renormalize_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each saved row's drug and disease to their current canonical identifiers and labels.

    Writes all rows as `renormalized_rows`, which `renormalize_saved` can refresh later.
    """
    inputs = Inputs(spark, data_dir)
    rows = identifiers.renormalize(inputs["linked_rows"], inputs["equivalences"])
    canonical_columns = [name for name in rows.columns if name.startswith("curie_")]
    saved = Outputs(spark, output_dir).save("renormalized_rows", rows)
    return saved.select("row_id", "drug_id", "disease_id", *canonical_columns)


def renormalize_saved(
    spark: SparkSession, data_dir: str, output_dir: str, name: str = "renormalized_rows"
) -> DataFrame:
    """Refresh the canonical identifiers of a saved table, overwriting it in place."""
    outputs = Outputs(spark, output_dir)
    rows = identifiers.renormalize(
        outputs.read(name), Inputs(spark, data_dir)["equivalences"]
    )
    return outputs.save(name, rows)


def settle_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve deprecated identifiers by following their replacement chains."""
    return identifiers.resolve_identifier_chains(
        Inputs(spark, data_dir)["equivalences"]
    )


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override computed drug identifiers with the curated corrections for each regulator."""
    inputs = Inputs(spark, data_dir)
    corrected = identifiers.apply_overrides(
        inputs["linked_rows"], inputs["drug_overrides"]
    )
    return corrected.select("row_id", "drug_id", "drug_label", "override_id")


def propose_ids(
    spark: SparkSession, data_dir: str, model: Responder | None = None
) -> DataFrame:
    """Ask the model to confirm each disease identifier or propose another from the lexicon."""
    inputs = Inputs(spark, data_dir)
    valid_rows = inputs["linked_rows"].filter(
        col("disease_name").isNotNull() & is_curie("disease_id")
    )
    links = valid_rows.select("disease_name", "disease_id").distinct()
    return linking.propose_ids(
        links, inputs["lexicon"], model or Responder(inputs["replies"])
    )


def judge_sufficiency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Responder | None = None,
) -> DataFrame:
    """Check whether ontology labels omit critical disease details. Writes `sufficiency`."""
    inputs = Inputs(spark, data_dir)
    indications = filter_linked_edges(inputs["linked_rows"], INDICATION)
    verdicts = linking.judge_sufficiency(
        indications, model or Responder(inputs["replies"])
    )
    return Outputs(spark, output_dir).save("sufficiency", verdicts)


def parse_lookup_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored responses from the name search service into ranked candidate rows."""
    responses = get_latest_answers(
        Inputs(spark, data_dir)["replies"], "lookup_drug", "lookup_disease"
    )
    projected = responses.select(
        substring_index("task", "_", -1), "request", "response"
    )
    return services.parse_lookup_responses(projected.toDF(*NAME_KEY, "response"))


def parse_normalizer_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored responses from the normalization service into an equivalence table."""
    responses = get_latest_answers(Inputs(spark, data_dir)["replies"], "normalize")
    return services.parse_normalizer_responses(
        responses.selectExpr("request AS curie", "response")
    )
