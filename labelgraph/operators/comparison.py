"""Comparison of generated lists with curated lists and external knowledge graphs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, explode, grouping, lit, when

from labelgraph.operators.joins import (
    attach,
    flag_membership,
    union_tables,
    union_with_flag,
)
from labelgraph.operators.ordering import first_row
from labelgraph.schemas import DISEASE, DRUG, PAIR_KEY

LEVELS = ("drug", "disease", "pair")


def get_graph_pairs(graph_edges: DataFrame, graph_name: str | None = None) -> DataFrame:
    """Return `list_name, drug_id, disease_id` for edges with no null endpoint.

    If `graph_name` is given, return only that graph's edges.
    """
    edges = graph_edges.selectExpr(
        "graph_name AS list_name", "drug AS drug_id", "disease AS disease_id"
    )
    valid = edges.filter("drug_id IS NOT NULL AND disease_id IS NOT NULL")
    return valid if graph_name is None else valid.filter(col("list_name") == graph_name)


def curated(lists: DataFrame, list_name: str) -> DataFrame:
    """Return the entries of the named curated list."""
    return lists.filter(col("list_name") == list_name)


def novel_edges(edges: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the distinct pairs in `edges` that are missing from the reference graph."""
    return (
        edges.select(*PAIR_KEY)
        .distinct()
        .join(reference.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_anti")
    )


def find_uncovered_rows(df: DataFrame, covered: DataFrame, column: str) -> DataFrame:
    """Return the rows of `df` whose value in `column` does not occur in `covered`."""
    return attach(df, covered.select(column).distinct(), [column], "left_anti")


def uncovered_diseases(lists: DataFrame, covered: DataFrame) -> DataFrame:
    """Return the curated diseases with no matching `disease_id` in `covered`, one label each."""
    curated_diseases = curated(lists, DISEASE).filter("curie IS NOT NULL")
    diseases = curated_diseases.groupBy(col("curie").alias("disease_id")).agg(
        F.min("curie_label").alias("label")
    )
    return find_uncovered_rows(diseases, covered, "disease_id")


def compare_sets(
    left: DataFrame,
    right: DataFrame,
    column: str,
    names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Compare the distinct non-null values of two single-column DataFrames.

    Each value is labeled with its `side`: `both` or `<name>_only`.
    """
    left_only, right_only = (lit(f"{name}_only") for name in names)
    side = (
        when(F.min("is_left"), left_only)
        .when(F.max("is_left"), "both")
        .otherwise(right_only)
    )
    values = union_with_flag(
        "is_left", true=left.toDF(column), false=right.toDF(column)
    )
    return (
        values.filter(col(column).isNotNull()).groupBy(column).agg(side.alias("side"))
    )


def compare_drug_list(merged: DataFrame, lists: DataFrame) -> DataFrame:
    """Compare the drug labels of a merged indication list with those of the curated drug list."""
    curated_drugs = curated(lists, DRUG).select("curie_label")
    return compare_sets(
        merged.select("drug_label"), curated_drugs, "label", ("indications", "list")
    )


def count_overlap_regions(lists: Mapping[str, DataFrame]) -> DataFrame:
    """Count the drugs, diseases and pairs in every region of the lists' Venn diagram.

    Each region is encoded as a bitmask with one bit per list. Empty regions are included.
    """
    bits = {name: 1 << position for position, name in enumerate(lists)}
    members = union_tables(
        lists[name].select(*PAIR_KEY, lit(bits[name]).alias("region")) for name in lists
    )
    level = (
        when(grouping("disease_id") == 1, "drug")
        .when(grouping("drug_id") == 1, "disease")
        .otherwise("pair")
    )
    regions = members.groupingSets(
        [["drug_id"], ["disease_id"], PAIR_KEY], *PAIR_KEY
    ).agg(level.alias("level"), bit_or("region").alias("region"), lit(1).alias("n"))
    zero_counts = members.sparkSession.range(
        1, 1 << len(lists), numPartitions=1
    ).select(
        explode(lit(list(LEVELS))).alias("level"), col("id").alias("region"), lit(0)
    )
    sizes = (
        regions.drop(*PAIR_KEY)
        .union(zero_counts)
        .groupBy("level", "region")
        .agg(F.sum("n").alias("n"))
    )
    flags = [f"region & {bit} != 0 AS `in_{name}`" for name, bit in bits.items()]
    return sizes.selectExpr("level", *flags, "n")


def explain_novel_edges(
    edges: DataFrame, reference: DataFrame, closure: DataFrame
) -> DataFrame:
    """Classify each novel pair by whether the reference graph has it at another ontology level.

    Both lookups join to ancestors: from novel pairs to find broader diseases, and from reference
    pairs to find narrower ones. This limits fan-out, because a term has few ancestors but can have
    many descendants.
    """
    novel = novel_edges(edges, reference)
    known = reference.select(*PAIR_KEY).distinct()
    novel_ancestors = attach(novel, closure, {"disease_id": "descendant"}, "inner")
    known_ancestors = attach(known, closure, {"disease_id": "descendant"}, "inner")
    broader = novel_ancestors.selectExpr(
        *PAIR_KEY,
        "'broader_known' AS kind",
        "ancestor AS related_id",
        "depth AS distance",
    )
    broader = attach(
        broader, known, {"drug_id": "drug_id", "related_id": "disease_id"}, "left_semi"
    )
    narrower = known_ancestors.selectExpr(
        "drug_id",
        "ancestor AS disease_id",
        "'narrower_known' AS kind",
        "disease_id AS related_id",
        "depth AS distance",
    )
    nearest = first_row(
        broader.unionByName(narrower), PAIR_KEY, ["kind", "distance", "related_id"]
    )
    related = novel.join(nearest, PAIR_KEY, "left")
    flagged = flag_membership(related, "drug_id", known.select("drug_id"), "has_drug")
    fallback_kind = when(col("has_drug"), "new_disease_for_drug").otherwise("new_drug")
    return flagged.withColumn("kind", coalesce("kind", fallback_kind)).drop("has_drug")
