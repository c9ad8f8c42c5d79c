"""Tests for joins that avoid shuffling a bucketed table, and for skewed request keys."""

import re

from pyspark.sql.functions import count, spark_partition_id

from labelgraph.operators import questions
from labelgraph.plans.answers import index_answers, create_model_responder
from labelgraph.plans.pair_table import PairTable
from labelgraph.queries import extraction
from labelgraph.sources.folders import Inputs, Outputs
from tests.support import (
    NEW_YEAR,
    append_parquet_file,
    assert_rows_equal,
    column,
    make_ok_log_rows,
    recorded,
    settings,
    table,
    write_tables,
)
from tests.test_enrichment import NO_RETRY_OR_THROTTLE_POLICY
from tests.test_scale import NO_BROADCAST, NO_COALESCING

NO_BROADCAST_OR_AQE = NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}


def get_pre_join_operators(df):
    """Return the physical plan operators between the bucketed table scan and its join."""
    plan_lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    nodes = [
        (match.start(), match[0])
        for line in plan_lines
        if (match := re.search("[A-Z]\\w+", line))
    ]
    (scan_index,) = (i for i, line in enumerate(plan_lines) if "Bucketed: true" in line)
    depth, operators = nodes[scan_index][0], set()
    for line, (_, name) in zip(
        reversed(plan_lines[:scan_index]), reversed(nodes[:scan_index])
    ):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            if "Join" in name:
                break
            depth, operators = indent, operators | {name}
    return operators


def test_merge_shuffles_only_incoming_rows(spark, out):
    def make_edges(row_ids):
        rows = (
            (row_id, "FDA", "indication", *["A:1"] * 7, NEW_YEAR) for row_id in row_ids
        )
        return table(spark, "linked_rows", *rows)

    pair_table = PairTable(spark, f"{out}/a b")
    pair_table.merge(make_edges(range(0, 40, 2)))
    pair_table.merge(make_edges(range(0, 40, 3)), "second")
    with settings(spark, NO_BROADCAST_OR_AQE | {"spark.sql.shuffle.partitions": "5"}):
        unseen_df = pair_table.unseen(make_edges(range(50)))
        assert get_pre_join_operators(unseen_df) <= {
            "ColumnarToRow",
            "Filter",
            "Project",
            "Sort",
        }
        expected = [n for n in range(50) if n >= 40 or (n % 2 and n % 3)]
        assert sorted(column(unseen_df, "row_id")) == expected
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("labelgraph")
    ]


def test_answer_index_avoids_shuffle_until_log_changes(spark, tmp_path, out):
    log_rows = make_ok_log_rows(
        ("allergen", "0", "old"), ("allergen", "0", "new"), ("diagnostic", "1", "x")
    )
    inputs = Inputs(spark, write_tables(tmp_path, replies=log_rows))
    outputs = Outputs(spark, out)
    index_answers(inputs, outputs)

    def get_answers():
        responder = create_model_responder(
            inputs, outputs, lambda call: "called", NO_RETRY_OR_THROTTLE_POLICY
        )
        df = spark.range(4).selectExpr("id", "string(id % 2) AS name")
        return responder.ask(
            df, questions.build_task_question("allergen", "name")
        ).select("name", "answer")

    with settings(spark, NO_BROADCAST_OR_AQE):
        answers_df = get_answers()
        assert get_pre_join_operators(answers_df) <= {
            "ColumnarToRow",
            "Filter",
            "Project",
            "Sort",
        }
        assert_rows_equal(answers_df, [("0", "new"), ("1", "called")] * 2)
    append_parquet_file(
        tmp_path, "replies", [(99, "allergen", "0", "ok", "newer", NEW_YEAR)]
    )
    assert_rows_equal(get_answers(), [("0", "newer"), ("1", "called")] * 2)


def test_annotations_from_index_match_annotations_from_log(spark, sample_dir):
    expected_df = extraction.annotate_passages(spark, sample_dir, None)
    with settings(spark, NO_BROADCAST):
        assert_rows_equal(
            extraction.annotate_from_index(spark, sample_dir), expected_df
        )


def test_hot_request_key_does_not_skew_partitions(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS name"
    )
    responder = recorded(spark, ("allergen", "0", "TRUE"), ("allergen", "1", "FALSE"))
    with settings(
        spark, NO_BROADCAST | NO_COALESCING | {"spark.sql.shuffle.partitions": "32"}
    ):
        answers_df = responder.ask(
            skewed_df, questions.build_task_question("allergen", "name")
        )
        partition_counts_df = answers_df.groupBy(spark_partition_id()).agg(
            count("*"), count("answer")
        )
        _, n_rows, n_answers = zip(*partition_counts_df.collect())
    assert (sum(n_rows), sum(n_answers)) == (30_000, 10_001) and max(
        n_rows
    ) < 1.5 * 30_000 / 32
