"""Tests for stored tables, exports, input validation and scratch space."""

import csv
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from labelgraph import runtime
from labelgraph.queries import merging, streams
from labelgraph.queries.hierarchy import subclass_graph
from labelgraph.schemas import STRING, SchemaError, struct
from labelgraph.sources import delimited, stored
from labelgraph.sources.folders import Inputs
from labelgraph.sources.incremental import MergedTable, MergeRules
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, column, make_df

SUM_MERGE_RULES = MergeRules("key bigint, n bigint", ["key"], {"n": F.sum})


def make_failing_df(spark):
    """Return a DataFrame that raises an error partway through evaluation."""
    error_expr = raise_error(lit("stopped"))
    return spark.range(8).select(
        col("id").alias("key"), when(col("id") < 7, 1).otherwise(error_expr).alias("n")
    )


def test_write_table_can_overwrite_its_own_source(spark, out):
    stored.write_table(spark.range(3), out)
    stored.write_table(stored.read_table(spark, out).selectExpr("id + 1 AS id"), out)
    assert sorted(column(stored.read_table(spark, out), "id")) == [1, 2, 3]
    assert stored.superseded_folders(spark, out) == [f"{out}/v000001"]


def test_failed_write_is_not_visible_to_readers(spark, out):
    with pytest.raises(SparkRuntimeException, match="stopped"):
        stored.write_table(make_failing_df(spark), out)
    with pytest.raises(stored.MissingTableError):
        stored.read_table(spark, out)
    stored.write_table(spark.range(1), out)
    with pytest.raises(SparkRuntimeException, match="stopped"):
        stored.write_table(make_failing_df(spark), out)
    assert_rows_equal(stored.read_table(spark, out), [(0,)])


def test_write_table_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        stored.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_merge_handles_replayed_batches_failures_and_compaction(spark, out):
    totals = MergedTable(spark, out, SUM_MERGE_RULES, fan_in=3)
    assert totals.read().isEmpty()
    batch_df = make_df(spark, SUM_MERGE_RULES.schema, (1, 1), (1, 1), (2, 5))
    for batch_name in "abca":
        totals.merge(batch_df, batch_name)
    assert len(totals.read().inputFiles()) == 1
    with pytest.raises(SparkRuntimeException, match="stopped"):
        totals.merge(make_failing_df(spark), "d")
    assert_rows_equal(totals.read(), [(1, 6), (2, 15)])
    totals.merge(batch_df, "d")
    assert_rows_equal(totals.read(), [(1, 8), (2, 20)])


def test_compaction_skips_older_and_larger_parts(spark, out):
    totals = MergedTable(spark, out, SUM_MERGE_RULES, fan_in=2)
    for n in range(1, 8):
        totals.merge(spark.sql(f"SELECT 0L AS key, {n} AS n"), n)
        assert_rows_equal(totals.read(), [(0, n * (n + 1) // 2)])
        assert totals.read_uncombined().count() == n.bit_count()


def test_merge_rejects_path_traversal_in_batch_name(spark, out):
    with pytest.raises(ValueError, match="tag"):
        MergedTable(spark, out, SUM_MERGE_RULES).merge(
            make_df(spark, SUM_MERGE_RULES.schema), "../elsewhere"
        )


@pytest.mark.parametrize("sep", [delimited.TAB, delimited.COMMA])
def test_exports_round_trip_through_spark_and_csv_reader(spark, out, sep):
    rows = [
        (str(n), a, b) for n, a in enumerate(EDGE_CASE_TEXTS) for b in EDGE_CASE_TEXTS
    ]
    df = make_df(spark, "n string, a string, b string", *rows)
    delimited.write_delimited(df.limit(1), out, sep)
    export_dir = delimited.write_delimited(df, out, sep)
    expected = [tuple(value or None for value in row) for row in rows]
    assert_rows_equal(delimited.read_export(spark, out, df.schema, sep), expected)
    csv_rows = []
    for part in Path(export_dir).glob("part-*"):
        with part.open(newline="", encoding="utf-8") as file:
            csv_rows += [
                [value or None for value in row.values()]
                for row in csv.DictReader(file, delimiter=sep)
            ]
    assert_rows_equal(csv_rows, expected)


def test_arrays_are_exported_as_json(spark, out):
    delimited.write_delimited(make_df(spark, "names array<string>", ["a", "b"]), out)
    assert_rows_equal(
        delimited.read_export(spark, out, struct(names=STRING)), [('["a","b"]',)]
    )


def test_external_file_columns_are_resolved_by_header_name(spark, tmp_path):
    nodes_path = tmp_path / "nodes.tsv"
    edges_path = tmp_path / "edges.tsv"
    nodes_path.write_text(
        "name\txref\tid\tcategory\nNone\t\tMONDO:1\tbiolink:Disease\n"
    )
    edges_path.write_text(
        "object\tpredicate\tsubject\r\nMONDO:1\tbiolink:subclass_of\tMONDO:2\r\n"
    )
    graph = subclass_graph(
        spark, str(tmp_path), nodes_tsv=str(nodes_path), edges_tsv=str(edges_path)
    )
    assert_rows_equal(graph, [("MONDO:1", "MONDO:2", "None", None, 1)])
    with pytest.raises(SchemaError, match="subject is missing"):
        subclass_graph(
            spark, str(tmp_path), nodes_tsv=str(nodes_path), edges_tsv=str(nodes_path)
        )


def test_input_validation_reports_all_schema_mismatches(spark, tmp_path):
    make_df(spark, "subject string, object int", ("a", 1)).write.parquet(
        str(tmp_path / "ontology_edges.parquet")
    )
    with pytest.raises(
        SchemaError, match="predicate is missing; object is int, not string"
    ):
        Inputs(spark, str(tmp_path))["ontology_edges"]


def test_missing_column_raises_before_writing(spark, tiny_dir, tmp_path, out):
    df = Inputs(spark, tiny_dir)["linked_rows"]
    df.drop("drug_id").write.parquet(str(tmp_path / "linked_rows.parquet"))
    for job in (merging.training_pairs, streams.stream_merged_list):
        with pytest.raises(SchemaError, match="drug_id is missing"):
            job(spark, str(tmp_path), out)
    assert not Path(out).exists()


def test_exported_input_gives_same_batch_and_streaming_results(
    spark, awkward_dir, tmp_path, out
):
    df = Inputs(spark, awkward_dir)["linked_rows"]
    (tmp_path / "linked_rows.tsv").symlink_to(delimited.write_delimited(df, out))
    assert df.filter(col("text").contains("\n")).count() > 0
    assert_rows_equal(Inputs(spark, tmp_path)["linked_rows"], df.replace("", None))
    for job in (merging.dedupe_edges, streams.stream_merged_list):
        assert_rows_equal(
            job(spark, tmp_path), job(spark, awkward_dir).replace("", None)
        )


def test_external_csv_allows_multiline_fields_and_rejects_malformed_records(
    spark, tmp_path
):
    nodes_path = tmp_path / "ontology_nodes.csv"
    nodes_path.write_bytes(b'name,id,category\r\n"two\nlines",A:1,x\r\n')
    assert_rows_equal(
        Inputs(spark, tmp_path)["ontology_nodes"], [("A:1", "x", "two\nlines")]
    )
    nodes_path.write_bytes(b"name,id,category\ntwo\nlines,A:1,x\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        Inputs(spark, tmp_path)["ontology_nodes"].select("name").collect()


def test_intermediate_rows_are_materialized_in_shared_folder(spark):
    df, total = runtime.materialize_measured(spark.range(5), "test", F.sum("id"))
    assert total == 10
    assert all(
        runtime.shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def is_stored(rows):
    return all(stored.exists(rows.sparkSession, path) for path in rows.inputFiles())


def test_temporary_scratch_cleans_up_only_its_own_tables(spark, out):
    def make_scratch_df():
        return runtime.materialize(spark.range(2), "test")

    existing_df = make_scratch_df()
    with runtime.temporary_scratch(spark):
        scoped_dfs = [
            make_scratch_df(),
            *runtime.side_by_side(spark, make_scratch_df, make_scratch_df),
        ]
        with pytest.raises(InterruptedError), runtime.temporary_scratch(spark):
            nested_df = make_scratch_df()
            raise InterruptedError
        assert not is_stored(nested_df) and all(map(is_stored, scoped_dfs))
        with ThreadPoolExecutor() as pool:
            other_job_df = pool.submit(make_scratch_df).result()
        result = stored.write_table(scoped_dfs[0], out)
    assert not any(map(is_stored, scoped_dfs))
    for df in (existing_df, other_job_df, result, make_scratch_df()):
        assert_rows_equal(df, [(0,), (1,)])


def test_local_shared_folder_is_stable_without_modifying_session():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    assert Path(runtime.shared_folder(session)).samefile(runtime.shared_folder(session))


def test_cluster_shared_folder_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
