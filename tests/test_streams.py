"""Tests that streaming results are independent of arrival order, batching and restarts."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from labelgraph.operators.downfill import inheritance
from labelgraph.queries import files, streams, streams_sql
from labelgraph.queries.shared_sql import EDGES
from labelgraph.sources.folders import Inputs, Outputs
from labelgraph.sources.incremental import read_batches
from labelgraph.streaming.labels import LatestLabels
from labelgraph.streaming.pairs import DownfilledList, MergedList
from labelgraph.streaming.replies import AnswerCache, CallHealth, PassageAnswers
from tests.support import (
    append_parquet_file,
    assert_rows_equal,
    column,
    collect_as_dicts,
    read_rows,
    run_sql,
)

pytestmark = pytest.mark.side_by_side


def run_stream_with_restart(table, data_dir, landing_dir, *input_names):
    """Stream shuffled rows in three files, failing once between a batch write and its commit."""
    inputs = Inputs(table.outputs.spark, landing_dir)
    rows_by_input = {name: read_rows(data_dir, name) for name in input_names}
    for name in input_names:
        random.Random(5).shuffle(rows_by_input[name])

    def write_input_files(part):
        for name in input_names:
            append_parquet_file(landing_dir, name, rows_by_input[name][part::3])

    def process_available_files():
        return table.catch_up(
            *(inputs.stream(name, files_per_batch=1) for name in input_names)
        )

    def apply_then_fail(batch_df, batch_id):
        type(table).apply(table, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    write_input_files(0)
    write_input_files(1)
    table.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        process_available_files()
    del table.apply
    write_input_files(2)
    return process_available_files()


@pytest.fixture
def outputs(spark, out):
    return Outputs(spark, out)


@pytest.mark.parametrize(
    ("kind", "statement", "names"),
    [
        (AnswerCache, streams_sql.STREAM_ANSWER_CACHE, ["replies"]),
        (CallHealth, streams_sql.STREAM_CALL_HEALTH, ["replies"]),
        (PassageAnswers, streams_sql.STREAM_PASSAGE_ANSWERS, ["passages", "replies"]),
    ],
    ids=["answers", "health", "passages"],
)
def test_call_log_tables_match_reference_sql(
    outputs, awkward_dir, tmp_path, kind, statement, names
):
    result = run_stream_with_restart(kind(outputs), awkward_dir, tmp_path, *names)
    assert_rows_equal(result, run_sql(awkward_dir, statement))


def test_small_batch_prunes_history_partitions_by_bucket(spark, outputs, tiny_dir):
    streams.stream_passage_answers(spark, tiny_dir, outputs.folder)
    table = PassageAnswers(outputs)
    for history in (table.passages, table.replies):
        pruned_df = table.near(history, spark.sql("SELECT 7 AS bucket"))
        scanned_files = column(
            pruned_df.select(input_file_name().alias("file")), "file"
        )
        assert scanned_files and all("/bucket=7/" in file for file in scanned_files)
        plan = pruned_df._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(bucket" in plan


def test_merged_list_quarantines_failed_rows(spark, outputs, awkward_dir, tmp_path):
    result = run_stream_with_restart(
        MergedList(outputs), awkward_dir, tmp_path, "linked_rows"
    )
    assert_rows_equal(result, run_sql(awkward_dir, streams_sql.STREAM_MERGED_LIST))
    failed_rows_sql = (
        f"SELECT row_id, text FROM linked_rows EXCEPT SELECT row_id, text FROM {EDGES}"
    )
    assert_rows_equal(
        read_batches(spark, outputs.path("failed_rows"), "row_id bigint, text string"),
        run_sql(awkward_dir, failed_rows_sql),
    )


def test_downfilled_list_matches_reference_sql(spark, outputs, awkward_dir, tmp_path):
    table = DownfilledList(
        outputs, inheritance(Inputs(spark, awkward_dir)["ontology_edges"])
    )
    result = run_stream_with_restart(table, awkward_dir, tmp_path, "linked_rows")
    assert_rows_equal(result, run_sql(awkward_dir, streams_sql.STREAM_DOWNFILL))


def get_latest_labels(labels_df, data_dir):
    archives = {row["archive_id"]: row for row in read_rows(data_dir, "label_archives")}
    labels_by_file = defaultdict(list)
    for label in collect_as_dicts(labels_df.filter("status = 'ok'")):
        label.update(archives[label["archive_id"]])
        labels_by_file[label["file_name"]].append(label)
    latest = (
        max(labels, key=lambda row: (row["received_at"], row["archive_id"]))
        for labels in labels_by_file.values()
    )
    columns = (
        "file_name",
        "archive_id",
        "received_at",
        "drug_name",
        "indications",
        "contraindications",
    )
    return [
        (*map(label.get, columns), len(labels_by_file[label["file_name"]]))
        for label in latest
    ]


def test_keeps_latest_valid_label_and_quarantines_invalid_labels(
    spark, outputs, awkward_dir, tmp_path
):
    labels_df = files.mine_labels(spark, awkward_dir)
    result = run_stream_with_restart(
        LatestLabels(outputs), awkward_dir, tmp_path, "label_archives"
    )
    assert_rows_equal(result, get_latest_labels(labels_df, awkward_dir))
    quarantined_df = read_batches(
        spark, outputs.path("rejected_labels"), "archive_id bigint, reason string"
    )
    assert_rows_equal(
        quarantined_df,
        labels_df.filter("status != 'ok'").select("archive_id", "status"),
    )


def test_rerun_without_new_files_is_idempotent(spark, sample_dir, out):
    expected = get_latest_labels(files.mine_labels(spark, sample_dir), sample_dir)
    for _ in range(2):
        assert_rows_equal(streams.stream_label_mining(spark, sample_dir, out), expected)
