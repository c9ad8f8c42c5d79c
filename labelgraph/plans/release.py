"""Atomically publish a release: merged and downfilled lists, the training table and reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, explode, lit

from labelgraph.operators import comparison, downfill, merging
from labelgraph.operators.hierarchy import BROAD_CLASS_CHILDREN
from labelgraph.operators.identifiers import renormalize
from labelgraph.operators.joins import union_tables
from labelgraph.plans import closure
from labelgraph.runtime import side_by_side
from labelgraph.schemas import PAIR_KEY, RELATION_PAIR_KEY, RELATIONS
from labelgraph.sources.folders import Inputs
from labelgraph.sources.stored import (
    current_folder,
    mark_finished,
    next_folder,
    write_all,
)

Tables = dict[str, DataFrame]

LOOKUP_TABLES = ("ontology_nodes", "ontology_edges", "graph_edges", "curated_lists")
INPUT_TABLES = ("linked_rows", "equivalences", *LOOKUP_TABLES)

# External graph names keyed by alias. Novel edges are those missing from the first graph.
Graphs = Mapping[str, str]
OUTSIDE_GRAPHS = {"a": "graph_a", "b": "graph_b"}

# Assets counted in the manifest, mapped to their drug and disease id columns.
ASSETS = {
    "indications": PAIR_KEY,
    "contraindications": PAIR_KEY,
    "indications_downfilled": PAIR_KEY,
    "contraindications_downfilled": PAIR_KEY,
    "training_pairs": ["drug_kg_node_id", "disease_kg_node_id"],
    "novel_edges": ["source", "target"],
}


def build_release(
    inputs: Inputs,
    path: str,
    graphs: Graphs = OUTSIDE_GRAPHS,
    fanout_limit: int = BROAD_CLASS_CHILDREN,
) -> DataFrame:
    """Build a new release from `linked_rows`, write it to `path` and return its manifest."""
    inputs.require(*INPUT_TABLES)
    linked_rows = inputs["linked_rows"]
    merged = {
        f"{relation}s": merging.merge_lists(
            merging.filter_linked_edges(linked_rows, relation)
        )
        for relation in RELATIONS
    }
    diseases = merging.filter_linked_edges(linked_rows).select("disease_id")
    get_descendants = partial(
        closure.heirs, inputs, fanout_limit=fanout_limit, roots=diseases
    )
    return publish(inputs, path, merged, get_descendants, graphs)


def publish(
    inputs: Inputs,
    path: str,
    merged: Tables,
    get_descendants: Callable[[], DataFrame],
    graphs: Graphs = OUTSIDE_GRAPHS,
    order: Sequence[str] = ("row_id",),
    equivalences: DataFrame | None = None,
) -> DataFrame:
    """Write the merged `indications` and `contraindications` and all their derived tables.

    `order` ranks rows within a regulator, and `equivalences` overrides the input table. The
    release replaces the previous one only after every table is written. Returns its manifest.
    """
    if not graphs:
        raise ValueError("a release is compared with at least one outside graph")
    spark = inputs.spark
    folder = next_folder(spark, path)
    lists, heirs = side_by_side(
        spark, lambda: write_all(spark, folder, merged), get_descendants
    )
    derived = _build_derived_tables(
        inputs, lists, heirs, order
    ) | _build_comparison_tables(inputs, lists, heirs, graphs)
    equivalences = equivalences or inputs["equivalences"]
    derived["indications_renormalized"] = renormalize(
        lists["indications"], equivalences
    )
    written = lists | write_all(spark, folder, derived)
    manifest = write_all(spark, folder, {"manifest": _build_manifest(spark, written)})[
        "manifest"
    ]
    mark_finished(spark, folder)
    return manifest


def read_asset(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table from the current release at `path`."""
    return spark.read.parquet(f"{current_folder(spark, path)}/{name}")


def _build_derived_tables(
    inputs: Inputs, lists: Tables, heirs: DataFrame, order: Sequence[str]
) -> Tables:
    nodes, order = inputs["ontology_nodes"], merging.precedence_order(*order)
    downfilled = {
        f"{name}_downfilled": downfill.downfill(
            edges, heirs, nodes, order, RELATION_PAIR_KEY
        )
        for name, edges in lists.items()
    }
    return downfilled | {
        "training_pairs": merging.build_labelled_pairs(union_tables(lists.values()))
    }


def _build_comparison_tables(
    inputs: Inputs, lists: Tables, heirs: DataFrame, graphs: Graphs
) -> Tables:
    indications = lists["indications"]
    curated = inputs["curated_lists"]
    edges = inputs["graph_edges"]
    external_pairs = {
        alias: comparison.get_graph_pairs(edges, name) for alias, name in graphs.items()
    }
    novel = comparison.novel_edges(indications, next(iter(external_pairs.values())))
    covered = downfill.get_covered_diseases(indications, heirs)
    return {
        "novel_edges": novel.toDF(*ASSETS["novel_edges"]),
        "reports/uncovered_diseases": comparison.uncovered_diseases(curated, covered),
        "reports/drug_list_comparison": comparison.compare_drug_list(
            indications, curated
        ),
        "reports/graph_overlap": comparison.count_overlap_regions(
            {"ours": indications, **external_pairs}
        ),
    }


def _build_manifest(spark: SparkSession, written: Mapping[str, DataFrame]) -> DataFrame:
    edges = [
        written[name].select(lit(name), *id_columns, lit(1))
        for name, id_columns in ASSETS.items()
    ]
    asset_names = spark.range(1, numPartitions=1).select(
        explode(lit(list(ASSETS))).alias("asset")
    )
    combined = union_tables(
        [asset_names, *(asset.toDF("asset", *PAIR_KEY, "row") for asset in edges)]
    )
    return combined.groupBy("asset").agg(
        count("row").alias("n_rows"),
        count_distinct("drug_id").alias("n_drugs"),
        count_distinct("disease_id").alias("n_diseases"),
    )
