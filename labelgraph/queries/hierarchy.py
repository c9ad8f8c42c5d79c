"""Disease ontology jobs: transitive closure, downfill and branch coverage.

When `closure_dir` is given, a job reads the closure written there by `disease_closure` instead of
recomputing it. The closure must have been built with the same `fanout_limit`. Likewise, when
`groups_dir` is given, a job reads the output of `condense_ontology`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labelgraph.operators import (
    comparison,
    cycles,
    downfill,
    hierarchy,
    merging,
    reachability,
)
from labelgraph.operators.joins import flag_membership, union_tables
from labelgraph.operators.ordering import first_row
from labelgraph.plans import closure
from labelgraph.plans.ontology import SavedOntology
from labelgraph.runtime import materialize, side_by_side
from labelgraph.schemas import (
    CONTRAINDICATION,
    DISEASE,
    INDICATION,
    RELATION_PAIR_KEY,
    TABLES,
)
from labelgraph.sources.delimited import TAB, read_delimited
from labelgraph.sources.folders import Inputs, Outputs

LABELS = ("drug_label", "disease_label")


def _get_subclass_links(inputs: Inputs) -> DataFrame:
    return hierarchy.subclass_links(inputs["ontology_edges"])


def _indications(inputs: Inputs) -> DataFrame:
    return merging.filter_linked_edges(inputs["linked_rows"], INDICATION)


def _get_curated_diseases(inputs: Inputs) -> DataFrame:
    return comparison.curated(inputs["curated_lists"], DISEASE).select("curie")


def _get_deduplicated_edges(inputs: Inputs) -> DataFrame:
    edges = merging.filter_linked_edges(inputs["linked_rows"])
    projected = edges.select(*RELATION_PAIR_KEY, *LABELS, "source", "row_id")
    return first_row(projected, RELATION_PAIR_KEY, merging.precedence_order())


def _read_ontology(
    inputs: Inputs, nodes_tsv: str | None, edges_tsv: str | None
) -> list[DataFrame]:
    return [
        read_delimited(inputs.spark, path, TABLES[name], TAB) if path else inputs[name]
        for name, path in [("ontology_nodes", nodes_tsv), ("ontology_edges", edges_tsv)]
    ]


def subclass_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    nodes_tsv: str | None = None,
    edges_tsv: str | None = None,
) -> DataFrame:
    """Extract the ontology's parent-child edges with term names. Writes `subclass_links`.

    Reads nodes and edges from the TSV files if given, otherwise from the input tables.
    """
    nodes, edges = _read_ontology(Inputs(spark, data_dir), nodes_tsv, edges_tsv)
    return Outputs(spark, output_dir).save(
        "subclass_links", hierarchy.build_subclass_graph(nodes, edges)
    )


def disease_closure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    roots: DataFrame | None = None,
    fanout_limit: int | None = None,
) -> DataFrame:
    """Compute the transitive closure with shortest-path distances. Writes `closure`."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    return closure.save_closure(inputs, outputs, fanout_limit, roots)


def ontology_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the ontology for cycles, undeclared terms, unreachable branches and high fan-out."""
    inputs = Inputs(spark, data_dir)
    return hierarchy.audit_ontology(
        inputs["ontology_nodes"], _get_subclass_links(inputs)
    )


def condense_ontology(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Condense strongly connected components. Writes `term_groups` and `group_links`."""
    condensed = closure.save_condensed_graph(
        Inputs(spark, data_dir), Outputs(spark, output_dir)
    )
    return cycles.with_parent_groups(condensed)


def most_specific_pairs(
    spark: SparkSession, data_dir: str, groups_dir: str | None = None
) -> DataFrame:
    """Flag pairs with no more specific disease listed for the same drug and relation."""
    inputs = Inputs(spark, data_dir)
    labels = reachability.build_interval_labels(
        closure.get_condensed_graph(inputs, groups_dir)
    )
    pairs = (
        merging.filter_linked_edges(inputs["linked_rows"])
        .select(RELATION_PAIR_KEY)
        .distinct()
    )
    counts = reachability.count_relatives(
        pairs, "disease_id", ["relation", "drug_id"], labels
    )
    return counts.withColumn("most_specific", col("n_narrower") == 0)


def branch_treatments(
    spark: SparkSession, data_dir: str, groups_dir: str | None = None
) -> DataFrame:
    """Compute `drugs_for_disease` without depths, for ontologies whose closure is too large."""
    inputs = Inputs(spark, data_dir)
    labels = reachability.build_interval_labels(
        closure.get_condensed_graph(inputs, groups_dir)
    )
    return reachability.find_branch_treatments(
        _indications(inputs), labels, _get_curated_diseases(inputs)
    )


def save_ontology(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fanout_limit: int = hierarchy.BROAD_CLASS_CHILDREN,
    nodes_tsv: str | None = None,
    edges_tsv: str | None = None,
) -> DataFrame:
    """Save subclass edges, closure and downfilled lists as `ontology` for incremental updates.

    Reads the ontology from the TSV files if given, otherwise from the input tables.
    """
    inputs = Inputs(spark, data_dir)
    ontology = SavedOntology(spark, Outputs(spark, output_dir).path("ontology"))
    ontology.save(
        *_read_ontology(inputs, nodes_tsv, edges_tsv),
        _get_deduplicated_edges(inputs),
        fanout_limit,
    )
    return ontology.read("downfilled")


def update_ontology(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    nodes_tsv: str | None = None,
    edges_tsv: str | None = None,
) -> DataFrame:
    """Incrementally update the output of `save_ontology` and return the changed entries.

    Reads the new version from the TSV files if given, otherwise from the input tables. Writes
    `ontology_changes` and `ontology_report`, which reports changed edges and reused ancestors.
    """
    outputs = Outputs(spark, output_dir)
    new_version = _read_ontology(Inputs(spark, data_dir), nodes_tsv, edges_tsv)
    changes, report = SavedOntology(spark, outputs.path("ontology")).update(
        *new_version
    )
    return outputs.save_all(ontology_changes=changes, ontology_report=report)[
        "ontology_changes"
    ]


def drugs_for_disease(
    spark: SparkSession, data_dir: str, closure_dir: str | None = None
) -> DataFrame:
    """Find the drugs indicated for each curated disease or any of its subclasses."""
    inputs = Inputs(spark, data_dir)
    closure_df = closure.get_closure(inputs, closure_dir)
    return hierarchy.drugs_for_disease(
        _indications(inputs), closure_df, _get_curated_diseases(inputs)
    )


def coverage_by_branch(
    spark: SparkSession, data_dir: str, closure_dir: str | None = None
) -> DataFrame:
    """Count the treated diseases and distinct indicated drugs in each ontology branch."""
    inputs = Inputs(spark, data_dir)
    closure_df = closure.get_closure(inputs, closure_dir)
    return hierarchy.compute_branch_coverage(
        _indications(inputs), _get_subclass_links(inputs), closure_df
    )


def downfill_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fanout_limit: int = hierarchy.BROAD_CLASS_CHILDREN,
    closure_dir: str | None = None,
) -> DataFrame:
    """Propagate each edge to the descendants of its disease, stopping at high-fan-out classes.

    Writes `downfilled`, partitioned by relation.
    """
    inputs = Inputs(spark, data_dir)
    order = merging.precedence_order()
    edges = merging.filter_linked_edges(inputs["linked_rows"])
    asserted, descendants = side_by_side(
        spark,
        lambda: materialize(_get_deduplicated_edges(inputs), "asserted"),
        lambda: closure.heirs(
            inputs, closure_dir, fanout_limit, edges.select("disease_id")
        ),
    )
    rows = downfill.downfill(
        asserted, descendants, inputs["ontology_nodes"], order, RELATION_PAIR_KEY
    )
    projected = rows.select(*RELATION_PAIR_KEY, *LABELS, "inferred", "row_id")
    return Outputs(spark, output_dir).save("downfilled", projected, "relation")


def downfill_impact(
    spark: SparkSession,
    data_dir: str,
    fanout_limit: int = hierarchy.BROAD_CLASS_CHILDREN,
    closure_dir: str | None = None,
) -> DataFrame:
    """Estimate the rows downfill would generate per asserted disease, to tune `fanout_limit`."""
    inputs = Inputs(spark, data_dir)
    edges = merging.filter_linked_edges(inputs["linked_rows"])
    descendants = closure.heirs(
        inputs, closure_dir, fanout_limit, edges.select("disease_id")
    )
    return downfill.compute_downfill_impact(edges, descendants)


def downfill_paths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fanout_limit: int = downfill.NARROW_CLASS_CHILDREN,
) -> DataFrame:
    """Propagate indications through low-fan-out classes and return each inheritance path.

    Writes `downfill_paths`, which also includes the asserted pairs.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    edges = _indications(inputs)
    nodes = inputs["ontology_nodes"]
    inferred = downfill.downfill_paths(
        edges, nodes, _get_subclass_links(inputs), fanout_limit
    )
    saved = outputs.save("downfill_paths", downfill.with_asserted(inferred, edges))
    return saved.filter("inferred").drop("inferred")


def downfill_seed_gated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fanout_limit: int = downfill.NARROW_SEED_CHILDREN,
) -> DataFrame:
    """Propagate indications from low-fan-out seed diseases to all of their descendants.

    Flags the diseases on the curated list. Writes `downfill_seed_gated` and a TSV export.
    """
    inputs = Inputs(spark, data_dir)
    edges = _indications(inputs)
    inferred = downfill.downfill_seed_gated(
        edges, _get_subclass_links(inputs), fanout_limit
    )
    rows = downfill.with_asserted(inferred, edges)
    flagged = flag_membership(
        rows, "disease_id", _get_curated_diseases(inputs), "in_disease_list"
    )
    return Outputs(spark, output_dir).save_and_export("downfill_seed_gated", flagged)


def ground_truth_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    older_dir: str | None = None,
) -> DataFrame:
    """Union indications, their downfill along low-fan-out paths, and contraindications.

    Lists written to `older_dir` by `import_older_lists` are appended without downfill. Writes
    `ground_truth` and a TSV export.
    """
    inputs = Inputs(spark, data_dir)
    asserted = _indications(inputs)
    paths = downfill.downfill_paths(
        asserted, inputs["ontology_nodes"], _get_subclass_links(inputs)
    )
    rows = union_tables(
        Inputs(spark, folder)["linked_rows"]
        for folder in (data_dir, older_dir)
        if folder
    )
    indications = [
        merging.filter_linked_edges(rows, INDICATION),
        downfill.paths_as_edges(paths, asserted),
    ]
    table = merging.ground_truth(
        union_tables(indications), merging.filter_linked_edges(rows, CONTRAINDICATION)
    )
    return Outputs(spark, output_dir).save_and_export("ground_truth", table)


def conflicting_pairs(
    spark: SparkSession, data_dir: str, closure_dir: str | None = None
) -> DataFrame:
    """Find pairs that are both indicated and contraindicated, directly or through downfill."""
    inputs = Inputs(spark, data_dir)
    edges = merging.filter_linked_edges(inputs["linked_rows"])
    descendants = closure.heirs(inputs, closure_dir, roots=edges.select("disease_id"))
    return downfill.find_conflicting_pairs(edges, descendants)
