"""Incremental updates of the transitive closure and downfilled lists when ontology links change.

Uses the delete-and-rederive (DRed) algorithm (Gupta, Mumick and Subrahmanian, 1993). Potentially
affected rows are deleted and rederived; all other rows are retained and reused in the derivation.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from labelgraph.functions import ColumnOrName
from labelgraph.operators import downfill, hierarchy
from labelgraph.operators.joins import (
    among,
    attach,
    not_among,
    salted_join,
    union_tables,
)
from labelgraph.operators.ordering import first_row
from labelgraph.runtime import materialize
from labelgraph.schemas import RELATION_PAIR_KEY

ADDED = "added"
REMOVED = "removed"
MOVED = "moved"


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added and removed rows with their `change_kind`. Both inputs must be deduplicated."""
    sides = {REMOVED: old_df, ADDED: new_df}
    tagged = union_tables(
        df.withColumn("change_kind", lit(kind)) for kind, df in sides.items()
    )
    change_kind = when(count("*") == 1, F.min("change_kind")).alias("change_kind")
    return (
        tagged.groupBy(old_df.columns)
        .agg(change_kind)
        .filter("change_kind IS NOT NULL")
    )


class ClosureUpdate(NamedTuple):
    """The updated closure, its diff against the old one, and a single-row metrics report."""

    rows: DataFrame
    changes: DataFrame
    report: DataFrame


def update_closure(
    saved: DataFrame, old_links: DataFrame, new_links: DataFrame
) -> ClosureUpdate:
    """Incrementally update the saved `descendants` closure from `old_links` to `new_links`.

    An ancestor is affected only if it is, or previously reached, the parent of a changed link.
    Unaffected terms cannot reach affected ones, so a path from an affected ancestor is a prefix of
    affected terms followed by a saved closure row. Only the links of affected terms are traversed.
    """
    changed_links = materialize(diff_rows(old_links, new_links), "changed-links")
    parents = changed_links.selectExpr("parent AS ancestor").distinct()
    ancestors = among(saved, parents, {"descendant": "ancestor"}).select("ancestor")
    affected = materialize(parents.union(ancestors).distinct(), "affected")
    retained, deleted = (
        join_fn(saved, affected, ["ancestor"]) for join_fn in (not_among, among)
    )
    retained = materialize(retained, "kept")

    affected_closure = hierarchy.closure(
        among(new_links, affected, {"parent": "ancestor"})
    )
    prefixes = affected_closure.toDF("ancestor", "via", "before")
    suffixes = retained.toDF("via", "descendant", "after")
    extended = salted_join(suffixes, prefixes, "via", spread_by="descendant")
    paths = affected_closure.union(
        extended.selectExpr("ancestor", "descendant", "before + after")
    )
    keys = ["ancestor", "descendant"]
    shortest_paths = paths.groupBy(keys).agg(F.min("depth").alias("depth"))
    derived = materialize(shortest_paths.filter("ancestor != descendant"), "derived")

    compared = deleted.toDF(*keys, "old_depth").join(
        derived.toDF(*keys, "new_depth"), keys, "full"
    )
    change_kind = when(isnull("old_depth"), ADDED).when(isnull("new_depth"), REMOVED)
    changes = compared.filter("NOT old_depth <=> new_depth").select(
        *keys,
        change_kind.otherwise(MOVED).alias("change_kind"),
        "old_depth",
        "new_depth",
    )
    metric_dfs = {
        "links_added": changed_links.filter(col("change_kind") == ADDED),
        "links_removed": changed_links.filter(col("change_kind") == REMOVED),
        "ancestors_reused": retained.select("ancestor").distinct(),
        "ancestors_recomputed": affected,
    }
    tagged = union_tables(
        df.select(lit(name).alias("mark")) for name, df in metric_dfs.items()
    )
    report = tagged.agg(
        *(count_if(col("mark") == name).alias(name) for name in metric_dfs)
    )
    return ClosureUpdate(retained.union(derived), changes, report)


class InferredUpdate(NamedTuple):
    """The retained inferred rows, the rederived pairs, and the pairs added or removed."""

    kept: DataFrame
    derived: DataFrame
    changes: DataFrame


def update_inferred(
    inferred: DataFrame,
    asserted: DataFrame,
    closure_update: ClosureUpdate,
    order_by: Sequence[ColumnOrName],
) -> InferredUpdate:
    """Update the inferred pairs and their `drug_label` after a closure update.

    A pair is affected only if one of its drug's asserted diseases gained or lost the pair's disease
    as a descendant. Each affected pair is rederived from the ancestors of its own disease.
    """
    delta = closure_update.changes.filter(col("change_kind") != MOVED).withColumn(
        "depth", lit(0)
    )
    delta = materialize(downfill.closure_to_descendants(delta), "turned")
    candidates = downfill.propagate_to_descendants(
        asserted.select(RELATION_PAIR_KEY), delta
    )
    affected = materialize(
        candidates.distinct().join(asserted, RELATION_PAIR_KEY, "left_anti"), "doubted"
    )

    ancestors = closure_update.rows.selectExpr("descendant AS disease_id", "ancestor")
    with_ancestors = salted_join(affected, ancestors, "disease_id", spread_by="drug_id")
    seeds = asserted.select(
        *RELATION_PAIR_KEY, "drug_label", struct(*order_by).alias("_order")
    )
    join_keys = {"relation": "relation", "drug_id": "drug_id", "ancestor": "disease_id"}
    supported = first_row(
        attach(with_ancestors, seeds, join_keys, "inner"), RELATION_PAIR_KEY, ["_order"]
    )
    derived = materialize(supported.select(*RELATION_PAIR_KEY, "drug_label"), "derived")
    retained, deleted = (
        join_fn(inferred, affected, RELATION_PAIR_KEY) for join_fn in (not_among, among)
    )
    changes = diff_rows(
        deleted.select(RELATION_PAIR_KEY), derived.select(RELATION_PAIR_KEY)
    )
    return InferredUpdate(retained, derived, changes)
