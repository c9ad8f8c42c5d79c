"""Tests that incremental rebuilds match a full build, using synthetic replies."""

from pathlib import Path

import pytest

from labelgraph.operators.calling import CallPolicy
from labelgraph.plans.lists import BuildSettings
from labelgraph.queries import builds
from labelgraph.sources.folders import Outputs
from tests import documents
from tests.support import (
    NEW_YEAR,
    append_parquet_file,
    assert_rows_equal,
    collect_as_dicts,
    make_ok_log_rows,
    sha256_hex,
)

SETTINGS = BuildSettings(("FDA",), ("indication",))
CONCEPTS = {"a": "A:1", "b": "A:2", "flu": "MONDO:1", "gout": "MONDO:5"}
VERDICTS = [
    (f"verify_{'disease' if 'MONDO' in curie else 'drug'}", f"{name}|{name}", "TRUE")
    for name, curie in CONCEPTS.items()
]


def label(archive_id, drug, text):
    section = documents.section(documents.INDICATIONS, text)
    return (
        archive_id,
        "folder",
        "a.zip",
        NEW_YEAR,
        documents.make_label_zip(section, ingredients=[drug]),
    )


@pytest.fixture
def data(tmp_path):
    data_dir = tmp_path / "tables"
    lexicon = [
        (c, n, n, "disease" if "MONDO" in c else "drug") for n, c in CONCEPTS.items()
    ]
    append_parquet_file(data_dir, "lexicon", lexicon)
    append_parquet_file(
        data_dir,
        "equivalences",
        [(curie, curie, name) for name, curie in CONCEPTS.items()],
    )
    append_parquet_file(data_dir, "label_archives", [label(1, "a", "flu")])
    for name in ("replies", "ontology_nodes"):
        append_parquet_file(data_dir, name, [])
    edges_tsv = "subject\tpredicate\tobject\nMONDO:2\tbiolink:subclass_of\tMONDO:1"
    (data_dir / "ontology_edges.tsv").write_text(edges_tsv)
    return data_dir


def changes(spark, data_dir, out, **options):
    result = builds.update_build(
        spark, str(data_dir), out, settings=SETTINGS, **options
    )
    return result.select("drug_id", "disease_id", "change_kind")


def report(spark, out):
    rows = collect_as_dicts(Outputs(spark, out).read("steps"))
    return {
        row["step"]: (row["action"], row["n_rows"], row["n_reused"]) for row in rows
    }


def test_rebuild_detects_new_replies_new_labels_and_same_size_edits(spark, data, out):
    append_parquet_file(
        data,
        "replies",
        make_ok_log_rows(("indication", sha256_hex("flu"), "flu"), *VERDICTS[:2]),
    )
    assert_rows_equal(changes(spark, data, out), [])

    append_parquet_file(
        data,
        "replies",
        make_ok_log_rows(("indication", sha256_hex("gout"), "gout"), *VERDICTS[2:]),
    )
    added = [("A:1", "MONDO:1", "added"), ("A:1", "MONDO:2", "added")]
    assert_rows_equal(changes(spark, data, out), added)
    steps = report(spark, out)
    assert steps["labels"] == steps["inheritance"] == ("reused", 1, 1)
    assert steps["links"] == ("updated", 2, 1)

    append_parquet_file(data, "label_archives", [label(0, "b", "gout")])
    edges_path = Path(data, "ontology_edges.tsv")
    edges_path.write_text(edges_path.read_text().replace("MONDO:2", "OTHER:2"))
    assert_rows_equal(
        changes(spark, data, out),
        [("A:1", "MONDO:1", "unchanged"), ("A:1", "MONDO:2", "removed")]
        + [("A:2", "MONDO:5", "added")],
    )
    steps = report(spark, out)
    assert (steps["labels"], steps["links"]) == (("updated", 2, 1), ("updated", 4, 2))


def test_rebuild_calls_new_backend_and_retries_after_outage(spark, data, out):
    def rebuild_with_backend(*failing_tasks):
        def backend(call):
            if call.task in failing_tasks:
                raise TimeoutError("made-up outage")
            return "flu" if call.task == "indication" else "TRUE"

        policy = CallPolicy(attempts=1, per_minute=None)
        return changes(spark, data, out, backend=backend, policy=policy)

    assert (
        changes(spark, data, out).isEmpty()
        and rebuild_with_backend("verify_disease").isEmpty()
    )
    assert rebuild_with_backend("indication", "verify_drug").count() == 2
    assert (
        report(spark, out)["passages"]
        == report(spark, out)["labels"]
        == ("reused", 1, 1)
    )
    rebuild_with_backend()
    assert {action for action, *_ in report(spark, out).values()} == {"reused"}
