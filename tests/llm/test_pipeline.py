"""Tests for the corpus pipeline, from raw documents to packed sequences."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from labelgraph.llm.__main__ import main as run_job
from labelgraph.runtime import materialize, scratch_folder
from labelgraph.sources.folders import Outputs
from labelgraph.sources.stored import MissingTableError
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import assert_rows_equal

BENCHMARK_ITEM = random_text("item", 20)
CLEAN = [(n, random_text(n, 40)) for n in range(100)]
EDGE_CASES = [
    (None, "no id"),
    (500, None),
    (501, ""),
    (502, random_text("long", 200_000)),
    (3, "id again"),
]
# The insult is made up for the test.
TOXIC = [(n, f"{random_text(n, 30)} snarfwit") for n in range(100, 140)]
DUPLICATES = [(200, CLEAN[0][1]), (201, f"{CLEAN[1][1]} more"), CLEAN[2]]
CONTAMINATED = [(300, f"{random_text(300, 50)} {BENCHMARK_ITEM}")]


@pytest.fixture
def folder(tmp_path):
    labels = {"doc_id": list(range(140)), "toxic": [0] * 100 + [1] * 40}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_filter_stage_removes_only_its_target_documents(spark, folder):
    docs_df = with_conflicting_columns(
        documents(spark, *CLEAN, *EDGE_CASES, *CONTAMINATED, *DUPLICATES, *TOXIC)
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    expected_dtypes = docs_df.dtypes
    for (name, stage), remaining_rows in zip(
        filters, [CONTAMINATED + DUPLICATES, CONTAMINATED, []], strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == expected_dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "text"), CLEAN + EDGE_CASES + remaining_rows
        )
    packed_df = pack(spark, docs_df, folder).filter("start = 0").select("doc_id")
    assert_rows_equal(packed_df, [(doc_id,) for doc_id, _ in CLEAN + EDGE_CASES])


def test_run_leaves_only_stage_outputs_in_scratch_dir(spark, folder):
    docs_df = documents(spark, *CLEAN, *CONTAMINATED, *DUPLICATES, *TOXIC)
    pq.write_table(docs_df.toArrow(), folder / "documents.parquet")
    scratch_dir = Path(scratch_folder(spark, "test").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.glob("*"))
    packed_df = corpus_pipeline.run(spark, folder).filter("start = 0").select("doc_id")
    assert_rows_equal(packed_df, [(doc_id,) for doc_id, _ in CLEAN])
    (output_dir,) = set(scratch_dir.glob("*")) - existing_paths
    assert sorted(path.name for path in output_dir.iterdir()) == sorted(
        corpus_pipeline.STAGE_NAMES
    )
    remaining_by_stage = [
        CONTAMINATED + DUPLICATES + TOXIC,
        CONTAMINATED + DUPLICATES,
        CONTAMINATED,
        [],
    ]
    expected = [
        (len(CLEAN + rows), sum(len(text) for _, text in CLEAN + rows))
        for rows in remaining_by_stage
    ]
    sizes_df = corpus_pipeline.compute_corpus_sizes(spark, folder, output_dir)
    assert sizes_df.select("n_documents", "n_bytes").collect() == expected


def test_interrupted_run_resumes_from_last_saved_stage(spark, folder, out):
    with pytest.raises(MissingTableError):
        corpus_pipeline.run(spark, folder, out, start="packing")
    pq.write_table(documents(spark, *CLEAN).toArrow(), folder / "documents.parquet")
    outputs = Outputs(spark, out)
    for name, n_rows in zip(corpus_pipeline.STAGE_NAMES, [4, 3, 2]):
        outputs.save(name, documents(spark, *CLEAN[:n_rows]))
    corpus_pipeline.main([str(folder), out, "--start", "packing"])
    assert_rows_equal(outputs.read("packing").select("doc_id"), [(0,), (1,)])


def test_cli_saves_single_job_output(spark, folder, out):
    docs_df = documents(spark, CLEAN[0], *CONTAMINATED)
    pq.write_table(docs_df.toArrow(), folder / "documents.parquet")
    run_job(["benchmark_overlap", str(folder), out])
    saved_df = Outputs(spark, out).read("benchmark_overlap")
    assert_rows_equal(saved_df.select("doc_id", "n_hit"), [(0, 0), (300, 20)])


def test_empty_corpus_returns_no_rows(spark, folder):
    pq.write_table(documents(spark).toArrow(), folder / "documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
