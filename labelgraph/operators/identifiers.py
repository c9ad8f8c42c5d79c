"""Normalize identifiers to their canonical ids and apply curated overrides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, nvl2, struct

from labelgraph.operators.joins import attach, union_tables
from labelgraph.runtime import materialize_measured
from labelgraph.schemas import ENTITY_TYPES


def normalize_ids(
    rows: DataFrame,
    column: str,
    equivalences: DataFrame,
    id_column: str,
    label_column: str,
) -> DataFrame:
    """Add the canonical id and label of `column` (one hop only). Both are null if unmapped."""
    mapped = equivalences.filter(col("canonical_id").isNotNull())
    lookup = mapped.select("curie", "canonical_id", "canonical_label")
    return attach(
        rows, lookup.toDF("curie", id_column, label_column), {column: "curie"}
    )


def renormalize(edges: DataFrame, equivalences: DataFrame) -> DataFrame:
    """Add or refresh the canonical id and label of each edge's drug and disease."""
    for entity_type in ENTITY_TYPES:
        output_columns = (f"curie_{entity_type}", f"curie_label_{entity_type}")
        edges = normalize_ids(
            edges.drop(*output_columns),
            f"{entity_type}_id",
            equivalences,
            *output_columns,
        )
    return edges


def with_preferred_ids(edges: DataFrame, equivalences: DataFrame) -> DataFrame:
    """Replace drug and disease ids with their canonical ids, leaving unmapped ids unchanged."""
    canonical_ids = {
        f"{entity_type}_id": coalesce(f"curie_{entity_type}", f"{entity_type}_id")
        for entity_type in ENTITY_TYPES
    }
    return (
        renormalize(edges, equivalences)
        .withColumns(canonical_ids)
        .select(edges.columns)
    )


def apply_overrides(
    rows: DataFrame, overrides: DataFrame, keys: Sequence[str] = ("source", "drug_name")
) -> DataFrame:
    """Replace `drug_id` and `drug_label` with curated values and add the applied `override_id`.

    The latest override for each key takes precedence even if its values are null, which lets
    curators remove an incorrect mapping.
    """
    latest_override = F.max(struct("override_id", "curie", "curie_label")).alias(
        "_override"
    )
    joined = attach(rows, overrides.groupBy(*keys).agg(latest_override), keys)
    corrections = {
        "drug_id": nvl2("_override", "_override.curie", "drug_id"),
        "drug_label": nvl2("_override", "_override.curie_label", "drug_label"),
        "override_id": col("_override.override_id"),
    }
    return joined.withColumns(corrections).drop("_override")


def resolve_identifier_chains(equivalences: DataFrame) -> DataFrame:
    """Resolve each CURIE transitively, returning its `status, final_id, final_label, hops`.

    A chain is `ok` if it reaches an id that maps to itself, `dangling` if it reaches an unmapped
    id and `cycle` if it loops. Uses pointer jumping: each iteration extends an unresolved chain by
    the whole chain of its current target, so n ids need log n iterations. Once an iteration
    completes no chains, the remaining ones are cycles.
    """
    chains = equivalences.selectExpr(
        "curie",
        "CASE WHEN canonical_id IS NULL THEN 'dangling' WHEN canonical_id = curie THEN 'ok' "
        "ELSE 'open' END AS status",
        "canonical_id AS reached",
        "canonical_label AS label",
        "if(canonical_id = curie, 0L, 1L) AS hops",
    )
    is_open = col("status") == "open"
    continue_condition = (count_if(is_open) > 0) & (count_if(~is_open) > 0)
    completed, should_continue = [], True
    while should_continue:
        unresolved = chains.filter(is_open).selectExpr(
            "curie", "reached AS via", "hops AS hops_before"
        )
        extended = attach(
            unresolved, union_tables([*completed, chains]), {"via": "curie"}
        ).selectExpr(
            "curie",
            "coalesce(status, 'dangling') AS status",
            "reached",
            "label",
            "hops_before + hops AS hops",
        )
        completed.append(chains.filter(~is_open))
        chains, should_continue = materialize_measured(
            extended, "walks", continue_condition
        )
    return union_tables([*completed, chains]).selectExpr(
        "curie",
        "if(status = 'open', 'cycle', status) AS status",
        "if(status = 'ok', reached, NULL) AS final_id",
        "if(status = 'ok', label, NULL) AS final_label",
        "int(if(status = 'ok', hops, NULL)) AS hops",
    )
