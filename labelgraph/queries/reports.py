"""Jobs that profile, compare and sample the lists, and report on the call log.

Jobs that take `closure_dir` read the transitive closure saved there by `disease_closure`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat, concat_ws, count, explode, lit

from labelgraph.operators import (
    call_log,
    comparison,
    counts,
    downfill,
    merging,
    sampling,
    sketches,
    tracing,
)
from labelgraph.operators.cleaning import drop_missing
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.identifiers import with_preferred_ids
from labelgraph.operators.mentions import extract_disease_lists
from labelgraph.operators.ordering import first_row
from labelgraph.plans import closure
from labelgraph.plans.release import OUTSIDE_GRAPHS
from labelgraph.runtime import materialize
from labelgraph.schemas import INDICATION, PAIR_KEY, RELATION_PAIR_KEY
from labelgraph.sources.delimited import COMMA, read_graph_file
from labelgraph.sources.folders import Inputs, Outputs


def _indications(inputs: Inputs) -> DataFrame:
    return merging.filter_linked_edges(inputs["linked_rows"], INDICATION)


def edge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, drugs, diseases and pairs in each regulator list and external graph."""
    inputs = Inputs(spark, data_dir)
    list_names = array(
        concat_ws("/", "source", "relation"), concat(lit("all/"), "relation")
    )
    regulator_pairs = merging.filter_linked_edges(inputs["linked_rows"]).select(
        explode(list_names).alias("list_name"), *PAIR_KEY
    )
    return counts.edge_stats(
        regulator_pairs.union(comparison.get_graph_pairs(inputs["graph_edges"]))
    )


def novel_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    graph_name: str = "graph_a",
    graph_csv: str | None = None,
) -> DataFrame:
    """List the indication pairs missing from an external graph. Writes `novel_edges`, also as CSV.

    The graph is read from the CSV files at `graph_csv` if given, otherwise from `graph_edges`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    graph = (
        read_graph_file(spark, graph_csv, graph_name)
        if graph_csv
        else inputs["graph_edges"]
    )
    novel = comparison.novel_edges(
        _indications(inputs), comparison.get_graph_pairs(graph, graph_name)
    )
    return outputs.save_and_export("novel_edges", novel.toDF("source", "target"), COMMA)


def explain_novel_edges(
    spark: SparkSession,
    data_dir: str,
    graph_name: str = "graph_a",
    closure_dir: str | None = None,
) -> DataFrame:
    """Classify novel indications as new or present in the graph at another hierarchy level."""
    inputs = Inputs(spark, data_dir)
    graph = comparison.get_graph_pairs(inputs["graph_edges"], graph_name)
    ancestry = closure.get_closure(inputs, closure_dir)
    return comparison.explain_novel_edges(_indications(inputs), graph, ancestry)


def grade_outside_edges(
    spark: SparkSession, data_dir: str, closure_dir: str | None = None
) -> DataFrame:
    """Grade each external graph edge as supported, contradicted, conflict or unknown.

    Both sides are normalized to preferred ids, and listed pairs also apply to disease subclasses.
    """
    inputs = Inputs(spark, data_dir)
    edges = merging.filter_linked_edges(inputs["linked_rows"])
    equivalences = inputs["equivalences"]
    pairs = edges.select(RELATION_PAIR_KEY).distinct()
    asserted = materialize(with_preferred_ids(pairs, equivalences), "asserted")
    external_edges = comparison.get_graph_pairs(inputs["graph_edges"]).toDF(
        "graph_name", *PAIR_KEY
    )
    descendants = closure.heirs(
        inputs, closure_dir, roots=asserted.select("disease_id")
    )
    return tracing.grade_edges(
        with_preferred_ids(external_edges, equivalences), asserted, descendants
    )


def uncovered_diseases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closure_dir: str | None = None,
) -> DataFrame:
    """List the curated diseases not covered by any indication, even after downfill.

    Writes `uncovered_diseases` and its row count, `uncovered_count`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    descendants = closure.heirs(
        inputs, closure_dir, roots=_indications(inputs).select("disease_id")
    )
    covered = downfill.get_covered_diseases(_indications(inputs), descendants)
    uncovered = comparison.uncovered_diseases(inputs["curated_lists"], covered)
    uncovered = outputs.save("uncovered_diseases", uncovered)
    outputs.save("uncovered_count", uncovered.agg(count("*").alias("n_diseases")))
    return uncovered


def compare_drug_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the drugs that have an indication with the curated drug list, by label.

    Writes `drug_list_comparison` and the label count per side, `drug_list_sides`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    edges = _indications(inputs).select(*PAIR_KEY, "drug_label", "source", "row_id")
    merged = first_row(edges, PAIR_KEY, merging.precedence_order())
    labels = outputs.save(
        "drug_list_comparison",
        comparison.compare_drug_list(merged, inputs["curated_lists"]),
    )
    sides = ["both", "indications_only", "list_only"]
    outputs.save(
        "drug_list_sides",
        counts.count_outcomes(labels, [], sides, "side", total="n_labels"),
    )
    return labels


def overlap_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drug, disease and pair overlap between our indications and two external graphs."""
    inputs = Inputs(spark, data_dir)
    edges = inputs["graph_edges"]
    graphs = {
        alias: comparison.get_graph_pairs(edges, name)
        for alias, name in OUTSIDE_GRAPHS.items()
    }
    return comparison.count_overlap_regions({"ours": _indications(inputs), **graphs})


def approx_edge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct drugs, diseases and pairs per month and to date."""
    return sketches.estimate_monthly_growth(
        merging.filter_linked_edges(Inputs(spark, data_dir)["linked_rows"])
    )


def approx_graph_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise similarity of our indications and the external graphs."""
    inputs = Inputs(spark, data_dir)
    indications = _indications(inputs).select(lit("ours").alias("list_name"), *PAIR_KEY)
    return sketches.estimate_overlap(
        indications.union(comparison.get_graph_pairs(inputs["graph_edges"]))
    )


def frequent_disease_names(
    spark: SparkSession, data_dir: str, one_in: int = 10_000
) -> DataFrame:
    """Find the most frequent disease names, where a single incorrect link affects many rows."""
    return counts.find_frequent_values(
        Inputs(spark, data_dir)["linked_rows"], "disease_name", one_in
    )


def review_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 100,
    seed: int = 42,
    replace: bool = False,
) -> DataFrame:
    """Sample passages and their extracted lists for curators. Writes `sample`, also as CSV."""
    inputs = Inputs(spark, data_dir)
    population = drop_missing(inputs["passages"], "text").drop("mined_at")
    sampled_passages = sampling.sample_exact(
        population, "passage_id", size, seed, replace
    )
    sample = extract_disease_lists(sampled_passages, Responder(inputs["replies"]))
    return Outputs(spark, output_dir).save_and_export("sample", sample, COMMA)


def slice_passages(
    spark: SparkSession, data_dir: str, offset: int = 100, size: int = 5000
) -> DataFrame:
    """Return a slice of the passages ordered by id, for trial runs or chunked processing."""
    passages = Inputs(spark, data_dir)["passages"].drop("mined_at")
    return sampling.slice_rows(passages, "passage_id", size, offset)


def unstable_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that the model or a service answered inconsistently across calls."""
    return call_log.find_inconsistent_answers(Inputs(spark, data_dir)["replies"])


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail latency per call type, for tuning concurrency and timeouts."""
    return call_log.latency_quantiles(Inputs(spark, data_dir)["replies"])
