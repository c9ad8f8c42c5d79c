"""Versioned storage and incremental updates for an ontology and its derived tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from labelgraph.operators import downfill, hierarchy
from labelgraph.operators.closure_updates import (
    InferredUpdate,
    diff_rows,
    update_closure,
    update_inferred,
)
from labelgraph.operators.joins import among, not_among, union_tables, union_with_flag
from labelgraph.operators.merging import precedence_order
from labelgraph.runtime import materialize, materialize_measured, side_by_side
from labelgraph.schemas import RELATION_PAIR_KEY
from labelgraph.sources import stored

TAG_PREFIX = "fanout-"
CHANGE_COLUMNS = (
    "asset",
    "from_id",
    "disease_id",
    "change_kind",
    "old_depth",
    "new_depth",
)


def _filter_traversable_links(links: DataFrame, fanout_limit: int) -> DataFrame:
    return hierarchy.drop_broad_terms(links, "parent", links, fanout_limit)


class SavedOntology:
    """Versioned store for the `links`, `terms`, `closure`, `heirs` and `downfilled` tables.

    `heirs` is the transitive closure excluding paths through broad classes. A version is committed
    only after all its tables are written, so an interrupted write leaves the previous one readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, name: str) -> DataFrame:
        """Read a table from the current version."""
        return self.spark.read.parquet(
            f"{stored.current_folder(self.spark, self.path)}/{name}"
        )

    def save(
        self, nodes: DataFrame, edges: DataFrame, asserted: DataFrame, fanout_limit: int
    ) -> None:
        """Fully recompute and save all tables. `asserted` has one row per relation and pair."""
        links = materialize(hierarchy.subclass_links(edges), "links")
        asserted, closure, pruned_closure = side_by_side(
            self.spark,
            partial(materialize, asserted, "asserted"),
            partial(hierarchy.descendants, links),
            partial(
                hierarchy.descendants, _filter_traversable_links(links, fanout_limit)
            ),
        )
        downfilled = downfill.downfill(
            asserted,
            downfill.closure_to_descendants(pruned_closure),
            nodes,
            precedence_order(),
            RELATION_PAIR_KEY,
        )
        tables = {
            "links": links,
            "closure": closure,
            "heirs": pruned_closure,
            "downfilled": downfilled,
        }
        self._publish(tables, nodes, fanout_limit)

    def update(self, nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply a new ontology version and return the changed rows and a reuse report per closure.

        Nothing is written if the links and term names are unchanged.
        """
        old_links = self.read("links")
        downfilled = self.read("downfilled")
        fanout_limit = int(
            stored.current_version(self.spark, self.path).tag.removeprefix(TAG_PREFIX)
        )
        links = materialize(hierarchy.subclass_links(edges), "links")
        traversable = _filter_traversable_links(
            old_links, fanout_limit
        ), _filter_traversable_links(links, fanout_limit)
        closure, pruned_closure = side_by_side(
            self.spark,
            partial(update_closure, self.read("closure"), old_links, links),
            partial(update_closure, self.read("heirs"), *traversable),
        )
        asserted = downfilled.filter("NOT inferred")
        inferred_update = update_inferred(
            downfilled.filter("inferred"), asserted, pruned_closure, precedence_order()
        )
        versions = [old_links, self.read("terms")], [
            links,
            hierarchy.get_disease_terms(nodes),
        ]
        if any(
            stored.fingerprint_rows(old) != stored.fingerprint_rows(new)
            for old, new in zip(*versions)
        ):
            inferred = self._labelled(inferred_update, nodes)
            tables = {
                "links": links,
                "closure": closure.rows,
                "heirs": pruned_closure.rows,
            }
            tables["downfilled"] = union_with_flag(
                "inferred", true=inferred, false=asserted
            )
            self._publish(tables, nodes, fanout_limit)

        closure_changes = closure.changes.select(lit("closure"), "*").toDF(
            *CHANGE_COLUMNS
        )
        reports = {"closure": closure.report, "heirs": pruned_closure.report}
        return (
            union_tables(
                [closure_changes, inferred_update.changes.toDF(*CHANGE_COLUMNS[:4])]
            ),
            union_tables(
                report.select(lit(name).alias("asset"), "*")
                for name, report in reports.items()
            ),
        )

    def _labelled(self, update: InferredUpdate, nodes: DataFrame) -> DataFrame:
        """Label all inferred pairs. Retained pairs reuse `disease_label` unless the name changed."""
        term_versions = (
            self.read("terms").distinct(),
            hierarchy.get_disease_terms(nodes).distinct(),
        )
        renamed, n_renamed = materialize_measured(
            diff_rows(*term_versions), "renamed", count("*")
        )
        retained, unlabelled = (
            update.kept.select(*update.derived.columns, "disease_label"),
            update.derived,
        )
        if n_renamed:
            retained, stale = (
                join_fn(retained, renamed, {"disease_id": "id"})
                for join_fn in (not_among, among)
            )
            unlabelled = unlabelled.union(stale.drop("disease_label"))
        return retained.union(
            hierarchy.with_term_name(unlabelled, "disease_id", nodes, "disease_label")
        )

    def _publish(
        self, tables: dict[str, DataFrame], nodes: DataFrame, fanout_limit: int
    ) -> None:
        folder = stored.next_folder(
            self.spark, self.path, f"{TAG_PREFIX}{fanout_limit}"
        )
        stored.write_all(
            self.spark, folder, tables | {"terms": hierarchy.get_disease_terms(nodes)}
        )
        stored.mark_finished(self.spark, folder)
