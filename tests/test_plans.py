"""Tests for persisted build steps, releases, the pair table and merge job outputs."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, explode

from labelgraph.operators import merging
from labelgraph.plans import release
from labelgraph.plans.pair_table import PairTable
from labelgraph.plans.steps import Build, Step
from labelgraph.queries import builds, reports, reports_sql
from labelgraph.queries import merging as merging_jobs
from labelgraph.queries.merging_sql import UPSERT_EDGES
from labelgraph.runtime import materialize
from labelgraph.schemas import SchemaError
from labelgraph.sources.delimited import read_export
from labelgraph.sources.folders import Inputs, Outputs
from labelgraph.sources.incremental import MergedTable
from labelgraph.sources.stored import MissingTableError, current_folder, exists
from tests.support import (
    append_parquet_file,
    assert_rows_equal,
    make_df,
    read_rows,
    run_sql,
)


@pytest.fixture
def outputs(spark, out):
    return Outputs(spark, out)


def make_counting_build(outputs, last="id * 2", settings=None):
    steps = [
        Step("numbers", lambda: outputs.spark.range(3)),
        Step(
            "shifted", lambda numbers: numbers.selectExpr("id + 1 AS id"), ["numbers"]
        ),
        Step("last", lambda shifted: shifted.selectExpr(f"{last} AS id"), ["shifted"]),
    ]
    return Build(outputs, steps, settings)


def get_executed_steps(outputs):
    return {
        row.step for row in outputs.read("steps").filter("action = 'ran'").collect()
    }


def test_saved_step_cleans_up_scratch_tables(spark, outputs):
    scratch_files = []

    def build_numbers():
        df = materialize(spark.range(2), "test")
        scratch_files.extend(df.inputFiles())
        return df

    assert_rows_equal(
        Build(outputs, [Step("numbers", build_numbers)]).run()["numbers"], [(0,), (1,)]
    )
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)


def test_resumed_build_reruns_only_incomplete_step(outputs):
    with pytest.raises(SparkRuntimeException, match="stopped"):
        make_counting_build(
            outputs, last="if(id < 3, id, raise_error('stopped'))"
        ).run()
    assert_rows_equal(make_counting_build(outputs).run()["last"], [(2,), (4,), (6,)])
    assert_rows_equal(
        outputs.read("steps"),
        [
            ("numbers", "reused", 3, 3),
            ("shifted", "reused", 3, 3),
            ("last", "ran", 3, 0),
        ],
    )


def test_step_rerun_or_settings_change_invalidates_downstream_steps(outputs):
    make_counting_build(outputs).run()
    make_counting_build(outputs).run_step("shifted")
    assert get_executed_steps(outputs) == {"shifted"}
    make_counting_build(outputs).run()
    assert get_executed_steps(outputs) == {"last"}
    make_counting_build(outputs, settings="other").run("shifted")
    assert get_executed_steps(outputs) == {"numbers", "shifted"}


def test_new_data_invalidates_only_dependent_steps(spark, outputs, tmp_path):
    input_path = tmp_path / "lines.txt"
    steps = [
        Step(
            "lines", lambda: spark.read.text(str(input_path)), reads=[str(input_path)]
        ),
        Step("counted", lambda df: df.groupBy().count(), ["lines"]),
        Step("unrelated", lambda: spark.range(1)),
    ]
    for text in ("a\n", "a\nb\n"):
        input_path.write_text(text)
        tables = Build(outputs, steps).run()
    assert_rows_equal(tables["counted"], [(2,)])
    assert get_executed_steps(outputs) == {"lines", "counted"}


def test_step_errors_list_missing_inputs_or_valid_steps(spark, tiny_dir, out):
    with pytest.raises(
        MissingTableError, match="pairs needs the saved output of mentions, links"
    ):
        builds.build_pairs(spark, tiny_dir, out, step="pairs")
    with pytest.raises(ValueError, match="the steps are mentions, links, pairs"):
        builds.build_pairs(spark, tiny_dir, out, step="pears")


def test_release_is_replaced_atomically(spark, awkward_dir, out, monkeypatch):
    manifest = builds.build_release(spark, awkward_dir, out)
    path = f"{out}/release"
    first_version_dir = current_folder(spark, path)
    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="stopped"
    ):
        patch.setattr(
            release,
            "renormalize",
            lambda df, _: df.selectExpr("int(raise_error('stopped'))"),
        )
        builds.build_release(spark, awkward_dir, out)
    assert current_folder(spark, path) == first_version_dir
    assert_rows_equal(builds.build_release(spark, awkward_dir, out), manifest)
    assert current_folder(spark, path) != first_version_dir
    sql_by_report = {
        "uncovered_diseases": reports_sql.UNCOVERED_DISEASES,
        "drug_list_comparison": reports_sql.COMPARE_DRUG_LIST,
        "graph_overlap": reports_sql.OVERLAP_REGIONS,
    }
    for name, sql in sql_by_report.items():
        assert_rows_equal(
            release.read_asset(spark, path, f"reports/{name}"),
            run_sql(awkward_dir, sql),
        )


def test_release_validates_inputs_before_writing(spark, tiny_dir, tmp_path, out):
    for name in set(release.INPUT_TABLES) - {"graph_edges"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{tiny_dir}/{name}.parquet")
    spark.range(1).write.parquet(str(tmp_path / "graph_edges.parquet"))
    with pytest.raises(SchemaError, match="graph_edges"):
        builds.build_release(spark, str(tmp_path), out)
    assert not Path(out).exists()


def test_batch_merge_is_order_independent_and_idempotent(spark, awkward_dir, out):
    edges = merging.filter_linked_edges(Inputs(spark, awkward_dir)["linked_rows"])
    is_early = col("linked_at") < merging_jobs.MID_YEAR
    pairs = PairTable(spark, out)
    for source in ["PMDA", "FDA", "PMDA", "EMA"]:
        pairs.merge(edges.filter(~is_early & (col("source") == source)), source)
    pairs.merge(edges.filter(is_early))
    assert_rows_equal(pairs.read(), run_sql(awkward_dir, UPSERT_EDGES))


def test_upsert_counts_late_arriving_rows_once_after_failure(
    spark, tiny_dir, tmp_path, out, monkeypatch
):
    rows = read_rows(tiny_dir, "linked_rows")
    original_merge = MergedTable.merge_combined

    def fail_on_october_batch(table, changes, batch):
        if batch.startswith("2025-10"):
            raise RuntimeError("stopped")
        return original_merge(table, changes, batch)

    append_parquet_file(tmp_path, "linked_rows", rows[::2])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(MergedTable, "merge_combined", fail_on_october_batch)
        merging_jobs.upsert_edges(spark, tmp_path, out)
    assert_rows_equal(
        merging_jobs.upsert_edges(spark, tiny_dir, out), run_sql(tiny_dir, UPSERT_EDGES)
    )
    files_before = sorted(Path(out).rglob("*"))
    assert_rows_equal(
        merging_jobs.upsert_edges(spark, tmp_path, out), run_sql(tiny_dir, UPSERT_EDGES)
    )
    assert sorted(Path(out).rglob("*")) == files_before


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_dir, outputs
):
    invalid_df = merging_jobs.validate_linked_rows(spark, awkward_dir, outputs.folder)
    combined_df = outputs.read("accepted_rows").union(
        outputs.read("quarantined_rows").drop("reasons")
    )
    assert_rows_equal(combined_df, Inputs(spark, awkward_dir)["linked_rows"])
    counts = (
        invalid_df.select("source", explode("reasons")).groupBy("source", "col").count()
    )
    assert_rows_equal(outputs.read("quarantine_counts"), counts)


def test_novel_edges_reads_and_writes_csv(spark, tiny_dir, outputs):
    graph = Inputs(spark, tiny_dir)["graph_edges"].filter("graph_name = 'graph_a'")
    export_dir = outputs.export("graph", graph.select("disease", "drug"), ",")
    novel_df = reports.novel_edges(
        spark, tiny_dir, outputs.folder, "from csv", export_dir
    )
    exported_df = read_export(
        spark, outputs.path("novel_edges_csv"), novel_df.schema, ","
    )
    assert_rows_equal(exported_df, run_sql(tiny_dir, reports_sql.NOVEL_EDGES))


def test_outer_merge_multiplies_duplicate_counts_and_matches_null_keys(spark):
    left = make_df(
        spark, "id string, only_here int", ("a", 1), ("a", 2), (None, 3), ("b", 4)
    )
    merged = merging.natural_outer_merge(
        {"left": left, "right": make_df(spark, "id string", "a", "a", "a", None)}
    )
    assert_rows_equal(merged, [("a", 2, 3, 6), (None, 1, 1, 1), ("b", 1, 0, 1)])


def test_ground_truth_accepts_lists_with_spreadsheet_headers(spark):
    def make_list_df(*headers):
        return make_df(
            spark,
            ", ".join(f"`{header}` string" for header in headers),
            tuple("0123456"),
        )

    common_headers = (
        "drug ID",
        "drug ID Label",
        "list of diseases",
        "disease IDs",
        "disease ID labels",
    )
    indications = make_list_df(
        "active ingredients in therapy", *common_headers, "Unnamed: 0"
    )
    contraindications = make_list_df(
        "active ingredients",
        "drug ID",
        "drug label",
        "disease list",
        "disease curie",
        "disease label",
        "original source text",
    )
    expected = [
        (*"012345", "1|4", True, False, None),
        (*"012345", "1|4", False, True, "6"),
    ]
    assert_rows_equal(merging.ground_truth(indications, contraindications), expected)


def test_union_sources_requires_common_columns(spark):
    with pytest.raises(SchemaError, match="EMA list: disease_id is missing"):
        merging.union_sources({"EMA": make_df(spark, "drug_id string")})
