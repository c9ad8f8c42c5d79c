"""Tests for data skew handling and query plans that scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from labelgraph.operators import downfill, joins, questions, tracing
from labelgraph.operators.joins import (
    among,
    attach,
    not_among,
    salted_join,
    apply_bloom_filter,
)
from labelgraph.queries import extraction, files, linking, merging, reports
from tests.support import (
    assert_rows_equal,
    record_calls,
    column,
    make_df,
    recorded,
    settings,
    table,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    "spark.sql.shuffle.partitions": "32",
}


def max_partition_fraction(df):
    sizes = column(df.groupBy(spark_partition_id()).agg(count("id").alias("n")), "n")
    return max(sizes) / sum(sizes)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan


def test_lookup_join_on_aggregated_table_splits_skewed_key(spark):
    df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "nullif(id, 0) AS id", "if(id % 3 = 0, 0, id) AS key"
    )
    totals = spark.range(200_000).groupBy((col("id") % 100_000).alias("key")).count()
    with settings(spark, NO_BROADCAST | NO_COALESCING | SMALL_PARTITIONS):
        assert max_partition_fraction(df.join(totals, "key")) > 1 / 3
        assert max_partition_fraction(attach(df, totals, ["key"], "inner")) < 0.1


def test_null_requests_do_not_cause_skew(spark):
    df = spark.range(0, 1000, numPartitions=50).selectExpr(
        "id", "if(id = 0, 'a', NULL) AS name"
    )
    responder = recorded(spark, ("allergen", "a", "TRUE"))
    with settings(spark, NO_BROADCAST | NO_COALESCING):
        answers = responder.ask(df, questions.build_task_question("allergen", "name"))
        assert max_partition_fraction(answers.filter("answer IS NULL")) < 0.3


def test_salted_join_distributes_high_fanout_key(spark):
    left_df = spark.range(3000).selectExpr("id", "if(id < 100, 0, id) AS key")
    right_df = spark.range(3000).selectExpr(
        "if(id < 300, 0, id) AS key", "id AS partner"
    )
    with settings(spark, NO_BROADCAST | NO_COALESCING):
        unsalted_df = left_df.join(right_df, "key").select("id", "key", "partner")
        salted_df = salted_join(left_df, right_df, "key", "id", rows_per_slice=500)
        assert_rows_equal(salted_df, unsalted_df)
        assert (
            max_partition_fraction(unsalted_df) > 0.9
            and max_partition_fraction(salted_df) < 0.3
        )


@pytest.mark.parametrize(
    "job",
    [
        extraction.lexicon_mentions,
        extraction.split_list_literals,
        linking.lookup_candidates,
        linking.resolve_names,
        linking.misspelled_names,
        linking.parse_lookup_replies,
        merging.merge_provenance,
        merging.regulator_gaps,
        reports.edge_stats,
        reports.overlap_regions,
    ],
)
def test_plan_avoids_cross_joins_single_partitions_broadcasts_and_udfs(
    spark, tiny_dir, plan_of, job
):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(job(spark, tiny_dir))
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|Broadcast|Python|Arrow", plan
    )


def test_candidates_are_limited_before_shuffle(spark, tiny_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit \[name.*30, Partial",
        plan_of(linking.lookup_candidates(spark, tiny_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(merging.collect_evidence(spark, tiny_dir))
    assert "EqualTo(relation,indication)" in plan and "text:string" not in plan
    assert plan.count("Exchange") == 1


def test_archives_are_parsed_once_and_never_shuffled(spark, tiny_dir, plan_of):
    plan = plan_of(files.label_sections(spark, tiny_dir))
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("n_words", [1, joins.SCREEN_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(joins, "SCREEN_WORDS", n_words)
    df = spark.range(5000).selectExpr("nullif(id, 0) AS id")
    keys_df = spark.range(0, 5000, 50).selectExpr("int(nullif(id, 0)) AS key")
    join_columns = {"id": "key"}
    assert_rows_equal(
        column(among(df, keys_df, join_columns), "id"), range(50, 5000, 50)
    )
    unmatched_ids = [None, *(n for n in range(5000) if n % 50)]
    assert_rows_equal(column(not_among(df, keys_df, join_columns), "id"), unmatched_ids)
    assert (apply_bloom_filter(df, keys_df, join_columns).count() < 110) == (
        n_words > 1
    )


def test_salted_join_filters_unmatched_keys_before_shuffle(spark, monkeypatch):
    left_df = spark.range(1000)
    right_df = spark.range(990, 3000)
    attach_calls = record_calls(monkeypatch, joins, "attach")
    with settings(spark, NO_BROADCAST):
        assert_rows_equal(
            column(salted_join(left_df, right_df, "id", "id"), "id"), range(990, 1000)
        )
    assert max(side.count() for side in attach_calls[0][:2]) < 20


def test_trace_pairs_aggregates_mentions_once(spark, plan_of):
    evidence = spark.range(2).selectExpr(
        *(f"'a' AS {name}" for name in ("relation", "drug_id", "disease_id", "source")),
        "'flu' AS disease_name",
        "id AS document_id",
    )
    descendants = make_df(
        spark, "disease_id string, heir string, depth int", ("a", "b", 1)
    )
    traced_df = tracing.trace_pairs(evidence, descendants)
    assert "collect_set" not in plan_of(traced_df)
    assert_rows_equal(
        traced_df.select("disease_id", "depth", "n_documents"),
        [("a", 0, 2), ("b", 1, 2)],
    )


def test_downfill_flags_inferred_pairs_without_anti_join(spark, plan_of):
    rows = [(drug, term, f"via {term}") for drug in ("A", None) for term in "ab"]
    asserted_df = make_df(
        spark, "drug_id string, disease_id string, drug_label string", *rows
    )
    descendants = make_df(
        spark, "disease_id string, heir string", *map(tuple, ["ab", "ac", "bc"])
    )
    downfilled_df = downfill.downfill(
        asserted_df, descendants, table(spark, "ontology_nodes"), ["drug_label"]
    )
    assert "LeftAnti" not in plan_of(downfilled_df)
    assert_rows_equal(
        downfilled_df.filter("inferred").select(asserted_df.columns),
        [("A", "c", "via a"), (None, "b", "via a"), (None, "c", "via a")],
    )
