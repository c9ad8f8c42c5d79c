"""Downfill: propagate drug-disease edges from a disease to its subclasses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    sort_array,
    struct,
    when,
    xxhash64,
)

from labelgraph.functions import ColumnOrName
from labelgraph.operators import hierarchy
from labelgraph.operators.joins import attach, salted_join, union_with_flag
from labelgraph.operators.ordering import first_row
from labelgraph.schemas import CONTRAINDICATION, INDICATION, PAIR_KEY, RELATION_PAIR_KEY

# Fan-out limits for the two path-based variants: only classes with fewer children propagate edges.
NARROW_CLASS_CHILDREN = 3
NARROW_SEED_CHILDREN = 4


def closure_to_descendants(closure: DataFrame) -> DataFrame:
    """Rename the columns of a transitive closure to `disease_id, heir, depth`."""
    return closure.selectExpr("ancestor AS disease_id", "descendant AS heir", "depth")


def inheritance(
    ontology_edges: DataFrame, fanout_limit: int = hierarchy.BROAD_CLASS_CHILDREN
) -> DataFrame:
    """Map each `disease_id` to its descendants (`heir`), without traversing broad classes."""
    links = hierarchy.subclass_links(ontology_edges)
    return closure_to_descendants(
        hierarchy.descendants(links, fanout_limit=fanout_limit)
    )


def propagate_to_descendants(edges: DataFrame, descendants: DataFrame) -> DataFrame:
    """Copy each edge to every descendant of its disease, with the descendant as `disease_id`."""
    propagated = salted_join(
        edges, descendants.drop("depth"), "disease_id", spread_by="drug_id"
    )
    return propagated.withColumn("disease_id", col("heir")).drop("heir")


def downfill(
    asserted: DataFrame,
    descendants: DataFrame,
    nodes: DataFrame,
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = tuple(PAIR_KEY),
) -> DataFrame:
    """Return the asserted edges plus one `inferred` edge for each new pair they propagate to.

    `asserted` must be unique on `keys`. An inferred edge takes its `drug_label` from its first
    source edge in `order_by` order and its `disease_label` from the ontology. Its other non-key
    columns are null.
    """
    seeds = asserted.select(*keys, "drug_label", struct(*order_by).alias("_order"))
    # Asserted pairs sort first within each group. The hash is a cheap leading sort key.
    candidates = union_with_flag(
        "_new",
        propagate_to_descendants(seeds, descendants),
        asserted.select(*keys).dropna(),
    )
    candidates = candidates.repartition(*keys).withColumn("_hash", xxhash64(*keys))
    deduplicated = first_row(candidates, ["_hash", *keys], ["_new", "_order"])
    new_pairs = deduplicated.filter("_new").select(*keys, "drug_label")
    inferred = hierarchy.with_term_name(new_pairs, "disease_id", nodes, "disease_label")
    return union_with_flag("inferred", true=inferred, false=asserted)


def _join_paths(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Join each distinct pair to its disease's paths, which are computed once for all drugs."""
    seeds = edges.selectExpr("drug_id", "disease_id AS seed").distinct()
    keyed_paths = paths.selectExpr(
        "path[0] AS seed", "array_join(path, '>') AS id_path", "*"
    )
    return salted_join(
        seeds, keyed_paths.drop("path"), "seed", spread_by="drug_id"
    ).drop("seed")


def downfill_paths(
    edges: DataFrame,
    nodes: DataFrame,
    links: DataFrame,
    fanout_limit: int | None = NARROW_CLASS_CHILDREN,
) -> DataFrame:
    """Return one row per distinct pair and path from its disease to a descendant.

    Paths only traverse classes with fewer than `fanout_limit` children; None disables the limit.
    `id_path` lists the ids along the path, and `inheritance` the names of all but the last term.
    """
    narrow_links = hierarchy.drop_broad_terms(links, "parent", links, fanout_limit)
    named_links = hierarchy.with_term_name(narrow_links, "parent", nodes, "step")
    paths = hierarchy.find_paths_from(
        edges.select("disease_id"),
        named_links.withColumn("step", coalesce("step", "parent")),
    )
    paths_with_target = paths.withColumn("disease_id", element_at("path", -1))
    labelled_paths = hierarchy.with_term_name(
        paths_with_target, "disease_id", nodes, "disease_label"
    )
    inheritance_paths = labelled_paths.withColumn(
        "inheritance", array_join("steps", "-->")
    ).drop("steps")
    return _join_paths(edges, inheritance_paths)


def downfill_seed_gated(
    edges: DataFrame, links: DataFrame, fanout_limit: int = NARROW_SEED_CHILDREN
) -> DataFrame:
    """Return one row per distinct pair and path, applying `fanout_limit` to seed diseases only."""
    diseases = edges.select("disease_id").distinct()
    paths = hierarchy.find_paths_from(
        hierarchy.drop_broad_terms(diseases, "disease_id", links, fanout_limit), links
    )
    paths_with_target = paths.withColumn("disease_id", element_at("path", -1))
    return _join_paths(edges, paths_with_target)


def paths_as_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the name and label columns of asserted edges to the output of `downfill_paths`.

    The inheritance chain becomes `disease_name`. A drug's name and label come from its first edge.
    """
    drug_names = edges.select("drug_id", "drug_name", "drug_label", "row_id")
    drugs = first_row(drug_names, ["drug_id"], ["row_id"]).drop("row_id")
    return attach(
        paths.withColumnRenamed("inheritance", "disease_name"), drugs, ["drug_id"]
    )


def with_asserted(inherited: DataFrame, edges: DataFrame) -> DataFrame:
    """Union inherited path rows with the distinct pairs of `edges`, adding an `inferred` flag."""
    seeds = edges.select(*PAIR_KEY).distinct().withColumn("id_path", col("disease_id"))
    return union_with_flag("inferred", true=inherited, false=seeds)


def get_covered_diseases(edges: DataFrame, descendants: DataFrame) -> DataFrame:
    """Return the `disease_id` values covered directly or by downfill. May contain duplicates."""
    direct = edges.select("disease_id").distinct()
    return direct.union(
        attach(descendants, direct, ["disease_id"], "left_semi").select("heir")
    )


def compute_downfill_impact(edges: DataFrame, descendants: DataFrame) -> DataFrame:
    """Count the edge copies downfill creates per relation and asserted disease with descendants.

    Multiplies the drug count by the descendant count instead of generating the copies.
    """
    pairs = edges.select(*RELATION_PAIR_KEY).distinct()
    drug_counts = pairs.groupBy("relation", "disease_id").agg(
        count("*").alias("n_drugs")
    )
    descendant_counts = descendants.groupBy("disease_id").agg(
        count("*").alias("n_heirs")
    )
    counts = attach(drug_counts, descendant_counts, ["disease_id"], "inner")
    return counts.withColumn("n_copies", col("n_drugs") * col("n_heirs"))


def find_conflicting_pairs(edges: DataFrame, descendants: DataFrame) -> DataFrame:
    """Find pairs that are both indicated and contraindicated, with their source assertions."""

    def collect_source_diseases(relation: str) -> Column:
        return sort_array(collect_list(when(col("relation") == relation, col("via"))))

    asserted = (
        edges.select(*RELATION_PAIR_KEY).distinct().withColumn("via", col("disease_id"))
    )
    all_edges = asserted.unionByName(propagate_to_descendants(asserted, descendants))
    pairs = all_edges.groupBy(*PAIR_KEY).agg(
        collect_source_diseases(INDICATION).alias("indicated_via"),
        collect_source_diseases(CONTRAINDICATION).alias("contraindicated_via"),
    )
    conflicts = pairs.filter(
        "size(indicated_via) > 0 AND size(contraindicated_via) > 0"
    )
    common_sources = array_intersect("indicated_via", "contraindicated_via")
    return conflicts.withColumn(
        "direct", array_contains(common_sources, col("disease_id"))
    )
