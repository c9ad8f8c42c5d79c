"""Link drug and disease names to identifiers, using an LLM to verify matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    nvl2,
    when,
)

from labelgraph.functions import ColumnOrName, as_column
from labelgraph.functions.identifiers import pair_key
from labelgraph.functions.replies import parse_verdict
from labelgraph.functions.text import clean_name, strip_ascii
from labelgraph.operators import lookup, questions, search
from labelgraph.operators.counts import count_outcomes
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.identifiers import normalize_ids
from labelgraph.operators.joins import attach, attach_salted, flag_membership
from labelgraph.operators.ordering import number_rows
from labelgraph.runtime import materialize
from labelgraph.schemas import DISEASE, DRUG, ENTITY_TYPES, NAME_KEY

LOOKUP_FAILED = "Error"
LINK_STATUSES = ("ok", "no_candidate", "no_match", "not_normalized")


def resolve_concepts(
    df: DataFrame,
    name_col: ColumnOrName,
    entity_type: str,
    candidates: DataFrame,
    keep_unresolved: bool = False,
    into: str | None = None,
) -> DataFrame:
    """Add `{into}_id` and `{into}_label` from the top candidate for each row's cleaned name.

    `into` defaults to the entity type. Rows without a candidate are dropped unless
    `keep_unresolved` is set.
    """
    into = into or entity_type
    top_ranked = candidates.filter(
        (col("entity_type") == entity_type) & (col("rank") == 1)
    )
    hits = top_ranked.select("name", "curie", "label").toDF(
        "_name", f"{into}_id", f"{into}_label"
    )
    keyed_df = df.withColumn("_name", clean_name(name_col))
    return attach(
        keyed_df, hits, ["_name"], "left" if keep_unresolved else "inner"
    ).drop("_name")


def link_top_hits(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Link `drug_name` and `disease_name` to their unverified top hits, or null if unmatched."""
    names = lookup.get_distinct_names(df, drug="drug_name", disease="disease_name")
    hits = materialize(search.candidates(names, lexicon, k=1), "hits")
    for entity in ENTITY_TYPES:
        df = resolve_concepts(df, f"{entity}_name", entity, hits, keep_unresolved=True)
    return df


def repair_unresolved(
    df: DataFrame, lexicon: DataFrame, sentinel: str = LOOKUP_FAILED
) -> DataFrame:
    """Retry lookups with prefix search where an ID equals `sentinel`, and flag the repaired IDs.

    Rows without the sentinel bypass the joins.
    """
    has_failed = {
        entity: col(f"{entity}_id").eqNullSafe(sentinel) for entity in ENTITY_TYPES
    }
    retry_cols = {
        entity: when(has_failed[entity], col(f"{entity}_name"))
        for entity in ENTITY_TYPES
    }
    needs_retry = has_failed[DRUG] | has_failed[DISEASE]
    retry_df = df.filter(needs_retry)
    valid_df = df.filter(~needs_retry)
    names = lookup.get_distinct_names(retry_df, **retry_cols)
    hits = materialize(search.candidates(names, lexicon, k=1, prefix=True), "hits")
    for entity, name_col in retry_cols.items():
        resolved = resolve_concepts(
            retry_df, name_col, entity, hits, keep_unresolved=True, into="hit"
        )
        repairs = {
            f"{entity}_id": coalesce("hit_id", f"{entity}_id"),
            f"{entity}_label": nvl2("hit_id", "hit_label", f"{entity}_label"),
            f"{entity}_repaired": col("hit_id").isNotNull(),
        }
        retry_df = resolved.withColumns(repairs).drop("hit_id", "hit_label")
        valid_df = valid_df.withColumn(f"{entity}_repaired", lit(False))
    return valid_df.unionByName(retry_df)


def tag_rows(
    df: DataFrame, question: questions.Question, model: Responder, tag_col: str
) -> DataFrame:
    """Add the model's verdict as the boolean column `tag_col`, null if missing or unparseable."""
    return model.ask(df, question, tag_col).withColumn(tag_col, parse_verdict(tag_col))


def compute_drug_tags(names: DataFrame, model: Responder) -> DataFrame:
    """Flag the distinct rows whose `name` is an allergy-test allergen or a diagnostic agent."""
    tasks = tuple(questions.DRUG_TAGS.values())
    question = questions.Question(tasks, col("_tag"), col("name"), repeats=False)
    responses = model.ask(names.withColumn("_tag", explode(lit(list(tasks)))), question)
    verdicts = (
        bool_or(when(col("_tag") == task, parse_verdict("answer"))).alias(tag)
        for tag, task in questions.DRUG_TAGS.items()
    )
    return responses.groupBy(names.columns).agg(*verdicts)


def tag_drugs(df: DataFrame, name_col: ColumnOrName, model: Responder) -> DataFrame:
    """Add the `compute_drug_tags` flags for the already cleaned names in `name_col`."""

    def lookup_tags(names: DataFrame) -> DataFrame:
        tagged = compute_drug_tags(names.withColumnRenamed("_name", "name"), model)
        return tagged.withColumnRenamed("name", "_name")

    keyed_df = df.withColumn("_name", as_column(name_col))
    return attach_salted(keyed_df, ["_name"], lookup_tags).drop("_name")


def verify_links(hits: DataFrame, model: Responder) -> DataFrame:
    """Add `verified`, true only if the model confirms that `first_label` matches `name`."""
    tagged = tag_rows(
        hits,
        questions.build_same_concept_question("name", "first_label"),
        model,
        "verified",
    )
    return tagged.fillna(False, "verified")


def _get_unverified_names(links: DataFrame) -> DataFrame:
    return links.filter("NOT verified").select(*NAME_KEY)


def rerank_links(
    links: DataFrame, candidates: DataFrame, model: Responder
) -> DataFrame:
    """Add `chosen_id`: `first_id` if verified, otherwise the candidate selected by the model.

    Only unverified names are sent to the model. Responses that are not candidate IDs are ignored.
    """
    options = lookup.format_candidates(
        attach(candidates, _get_unverified_names(links), NAME_KEY, "left_semi")
    )
    responses = model.ask(
        options, questions.build_entity_type_question("choose", "name")
    )
    choice = strip_ascii("answer")
    valid_choices = responses.filter(array_contains("curies", choice)).select(
        *NAME_KEY, choice.alias("pick")
    )
    chosen_id = when(col("verified"), col("first_id")).otherwise(col("pick"))
    return links.join(valid_choices, NAME_KEY, "left").select(
        *links.columns, chosen_id.alias("chosen_id")
    )


def with_link_status(links: DataFrame) -> DataFrame:
    """Add `status`: `ok`, or the first linking stage that failed."""
    status = (
        when(col("first_id").isNull(), "no_candidate")
        .when(col("chosen_id").isNull(), "no_match")
        .when(col("final_id").isNull(), "not_normalized")
    )
    return links.withColumn("status", status.otherwise("ok"))


def link_entities(
    names: DataFrame,
    lexicon: DataFrame,
    equivalences: DataFrame,
    model: Responder,
    k: int = lookup.MAX_CANDIDATES,
    bounded: bool | None = None,
    searcher: search.Searcher = search.search_for_linking,
) -> DataFrame:
    """Link distinct cleaned names to preferred identifiers, one row per name.

    The top hit from prefix search is kept if the model verifies it. Otherwise the model
    chooses among `k` candidates found without prefix search. The chosen ID is then normalized.
    `bounded` search, the default for large lexicons, affects performance but not results.
    """
    hits, get_candidates = searcher(names.select(NAME_KEY), lexicon, k, bounded)
    top_hits = hits.selectExpr(*NAME_KEY, "curie AS first_id", "label AS first_label")
    verified = materialize(
        verify_links(names.join(top_hits, NAME_KEY, "left"), model), "verified"
    )
    reranked = rerank_links(
        verified, get_candidates(_get_unverified_names(verified)), model
    )
    normalized = normalize_ids(
        reranked, "chosen_id", equivalences, "final_id", "final_label"
    )
    return with_link_status(normalized)


def count_link_outcomes(links: DataFrame) -> DataFrame:
    """Count names by status, and top hits replaced by the model, for each entity type."""
    n_replaced = count_if(col("chosen_id") != col("first_id"))
    return count_outcomes(
        links,
        ["entity_type"],
        LINK_STATUSES,
        "status",
        total="n_names",
        n_replaced=n_replaced,
    )


def link_mentions(mentions: DataFrame, links: DataFrame) -> DataFrame:
    """Add the final ID and label of each mention's drug and disease, or null if linking failed."""
    linked = mentions.withColumn("_drug_name", clean_name("drug_name"))
    for entity, name_col in ((DRUG, "_drug_name"), (DISEASE, "disease_name")):
        resolved = links.filter(
            (col("entity_type") == entity) & (col("status") == "ok")
        )
        resolved = resolved.selectExpr(
            "name", f"final_id AS {entity}_id", f"final_label AS {entity}_label"
        )
        linked = attach(linked, resolved, {name_col: "name"})
    return linked.drop("_drug_name")


def build_unresolved_worklist(mentions: DataFrame, links: DataFrame) -> DataFrame:
    """Return names that failed to link, with a `priority` rank by descending passage count."""
    name_cols = [
        clean_name("drug_name").alias(DRUG),
        col("disease_name").alias(DISEASE),
    ]
    occurrences = mentions.unpivot("passage_id", name_cols, *NAME_KEY)
    name_stats = occurrences.groupBy(*NAME_KEY).agg(
        count("*").alias("n_mentions"),
        count_distinct("passage_id").alias("n_passages"),
        F.min("passage_id").alias("example_passage_id"),
    )
    failed = links.filter(col("status") != "ok").select(
        *NAME_KEY, "status", "first_label"
    )
    worklist = materialize(failed.join(name_stats, NAME_KEY), "worklist")
    return number_rows(
        worklist, [desc("n_passages"), "name"], "priority", ["entity_type"], start=1
    )


def propose_ids(df: DataFrame, lexicon: DataFrame, model: Responder) -> DataFrame:
    """Ask the model to confirm or replace each `disease_id`. New IDs must be in the lexicon."""
    request = pair_key("disease_name", "disease_id")
    question = questions.build_task_question(
        "propose", request, name="disease_name", curie="disease_id"
    )
    responses = model.ask(df, question).withColumn("answer", strip_ascii("answer"))
    disease_ids = lexicon.filter(col("entity_type") == DISEASE).select("curie")
    answer = col("answer")
    is_confirmed = answer == col("disease_id")
    outcome = (
        when(answer.isNull(), "no_answer")
        .when(is_confirmed, "confirmed")
        .when(col("known"), "changed")
        .otherwise("no_match")
    )
    return flag_membership(responses, "answer", disease_ids, "known").select(
        *df.columns,
        outcome.alias("outcome"),
        when(is_confirmed | col("known"), answer).alias("proposed_id"),
    )


def judge_sufficiency(df: DataFrame, model: Responder) -> DataFrame:
    """Ask the model, per disease name and label, if the label preserves all critical details."""
    pair_cols = ["disease_name", "disease_label"]
    pairs = (
        df.dropna(subset=pair_cols).groupBy(*pair_cols).agg(count("*").alias("n_rows"))
    )
    responses = model.ask(pairs, questions.sufficiency())
    return responses.withColumn("sufficient", parse_verdict("answer"))
