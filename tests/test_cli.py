"""Tests for the command-line interface."""

import json

import pytest

from labelgraph import cli
from labelgraph.sources.folders import Outputs
from tests import documents
from tests.support import append_parquet_file, assert_rows_equal, column


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    assert "dedupe_edges Keep the first whole row" in " ".join(
        capsys.readouterr().out.split()
    )


def test_run_command_parses_options_and_saves_result(spark, tiny_dir, out):
    cli.main(["run", "slice_passages", tiny_dir, out, "offset=2", "size=3"])
    assert sorted(column(Outputs(spark, out).read("result"), "row_index")) == [2, 3, 4]
    with pytest.raises(SystemExit, match="cannot take size=many"):
        cli.main(["run", "slice_passages", tiny_dir, out, "size=many"])


def make_fake_backend():
    """Return a backend that fakes both the model and the name services with canned responses."""

    def respond(call):
        if call.task.startswith("lookup"):
            hits = [
                {"curie": f"{prefix}:{call.prompt}", "label": call.prompt}
                for prefix in ("X", "MONDO")
            ]
            return json.dumps(hits)
        if call.task == "normalize":
            return json.dumps({call.prompt: {"id": {"identifier": call.prompt}}})
        return {"verify_drug": "TRUE", "choose_disease": "MONDO:flu"}.get(
            call.task, "flu"
        )

    return respond


REMOTE = make_fake_backend()


def test_build_command_runs_from_raw_files_without_cached_replies(spark, tmp_path, out):
    contraindications_section = documents.section(
        documents.CONTRAINDICATIONS, "Not with flu."
    )
    raw_files = {
        "labels/a.zip": documents.make_label_zip(
            contraindications_section, ingredients=["a"]
        ),
        "pmda/a.csv": documents.make_pmda_csv(("A", "For flu.")),
        "tables/ontology_nodes.csv": b"id,category,name\nMONDO:2,biolink:Disease,bird flu",
        "tables/ontology_edges.tsv": (
            b"subject\tpredicate\tobject\nMONDO:2\tbiolink:subclass_of\tMONDO:flu"
        ),
    }
    for name, content in raw_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    for name in ("replies", "drug_overrides"):
        append_parquet_file(tmp_path / "tables", name, [])
    command = [
        *("build", f"{tmp_path}/tables", out, "--regulators", "FDA", "PMDA"),
        *(
            "--label-folders",
            f"{tmp_path}/labels",
            "--pmda-folders",
            f"{tmp_path}/pmda",
        ),
        *("--backend", f"{__name__}:REMOTE", "--services", f"{__name__}:REMOTE"),
        *("--calls-per-minute", "60000"),
    ]
    cli.main(command)
    outputs = Outputs(spark, out)
    assert_rows_equal(
        outputs.read("indications_downfilled").select(
            "drug_id", "disease_id", "disease_label", "source"
        ),
        [("X:a", "MONDO:flu", None, "PMDA"), ("X:a", "MONDO:2", "bird flu", None)],
    )
    cli.main([*command, "--step", "training_pairs"])
    assert_rows_equal(outputs.read("steps"), [("training_pairs", "ran", 2, 0)])
