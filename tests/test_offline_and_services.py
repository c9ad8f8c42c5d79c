"""Tests for builds that use offline batches or name services. All responses are synthetic."""

import json
from pathlib import Path

import pytest

from labelgraph.operators import lookup
from labelgraph.operators.calling import CallPolicy
from labelgraph.operators.context import extract_context
from labelgraph.operators.enrichment import Responder
from labelgraph.plans.answers import create_model_responder
from labelgraph.plans.lists import BuildSettings
from labelgraph.plans.release import read_asset
from labelgraph.queries import builds, extraction, offline
from labelgraph.sources.batch_files import read_requests
from labelgraph.sources.folders import Inputs, Outputs
from tests.support import (
    append_parquet_file,
    assert_rows_equal,
    to_row_multiset,
    record_calls,
    column,
    make_ok_log_rows,
    sha256_hex,
    write_tables,
)
from tests.test_enrichment import BackendSpy, passages
from tests.test_rebuilds import SETTINGS, label

pytestmark = pytest.mark.side_by_side


def results(spark, out, respond, *extra_lines):
    """Write a JSONL result for each exported prompt that `respond` answers and return the path."""
    requests = read_requests(spark, f"{out}/requests").collect()
    responses = ((row.request_key, respond(row.prompt)) for row in requests)
    lines = [
        json.dumps({"key": key, "response": text}) for key, text in responses if text
    ]
    path = Path(f"{out}-results-{sha256_hex(repr(lines))}.jsonl")
    path.write_text("\n".join([*lines, *extra_lines]))
    return str(path)


def test_offline_build_waits_for_results_before_starting_next_round(
    spark, tmp_path, out
):
    lexicon = [("A:1", "a", "a", "drug"), ("M:1", "flu", "flu", "disease")]
    lexicon.append(("M:2", "bird flu", "bird flu", "disease"))
    data_dir = write_tables(
        tmp_path / "tables",
        label_archives=[label(1, "a", "for flu"), label(2, "a", "lost")],
        lexicon=lexicon,
        equivalences=[(curie, curie, name) for curie, name, *_ in lexicon],
    )
    responses_by_keyword = {
        "lost": None,
        "Which diseases": "flu",
        "'a'": "TRUE",
        "same": "FALSE",
        "option": "M:2",
    }

    def respond(prompt):
        return next(
            (
                text
                for keyword, text in responses_by_keyword.items()
                if keyword in prompt
            ),
            "[]",
        )

    def resume_build(results_path=None):
        status_df = offline.offline_build(spark, data_dir, out, results_path, SETTINGS)
        return to_row_multiset(status_df.select("round_no", "status"))

    assert resume_build() == resume_build() == {(1, "pending"): 2}
    first_results_path = results(
        spark, out, respond, "cut {", '{"key": "stray", "response": "flu"}'
    )
    expected_after_first_round = {(1, "ok"): 1, (1, "error"): 1, (2, "pending"): 2}
    assert (
        resume_build(first_results_path)
        == resume_build(first_results_path)
        == expected_after_first_round
    )
    outputs = Outputs(spark, out)
    assert_rows_equal(
        column(outputs.read("rejected_results"), "reason"),
        ["unreadable", "unknown_key"],
    )
    assert read_requests(spark, f"{out}/resubmit").first().prompt.endswith("lost")
    for _ in range(3):
        assert not outputs.has("training_pairs")
        status_counts = resume_build(results(spark, out, respond))
    assert status_counts == {
        (1, "ok"): 1,
        (1, "error"): 1,
        (2, "ok"): 2,
        (3, "ok"): 1,
        (4, "ok"): 1,
    }
    assert_rows_equal(outputs.read("training_pairs"), [("A:1", "M:2", True)])
    assert len(list(Path(out, "labels").iterdir())) == 1
    assert read_requests(spark, f"{out}/requests").isEmpty()


def test_custom_prompts_populate_columns_when_results_arrive_out_of_order(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "tables", passages=passages("a", "a", "lost", "", None)
    )
    results_paths = {}
    for prompt in ("One {x}", "Two"):
        assert offline.export_column_prompts(spark, data_dir, out, prompt).count() == 2
        results_paths[prompt] = results(
            spark, out, lambda text: "lost" not in text and text
        )
    mismatched_df = offline.annotate_column(
        spark, data_dir, out, results_paths["Two"], "one", "One {x}"
    )
    assert set(column(mismatched_df, "one")) == {None}
    annotated_df = offline.annotate_column(
        spark, data_dir, out, results_paths["One {x}"], "two", "Two"
    )
    answered = ("a", "One {x}\n\nInput: a", "Two\n\nInput: a")
    unanswered = [(text, None, None) for text in ("lost", "", None)]
    assert_rows_equal(
        annotated_df.select("text", "one", "two"), [answered, answered, *unanswered]
    )
    assert column(read_requests(spark, f"{out}/requests"), "prompt") == [
        "Two\n\nInput: lost"
    ]
    with pytest.raises(ValueError, match="of its own"):
        offline.annotate_column(
            spark, data_dir, out, results_paths["Two"], "Text", "Two"
        )


def test_batch_response_to_different_prompt_is_not_used_as_clinical_context(
    spark, tmp_path, out
):
    data_dir = write_tables(tmp_path / "tables", passages=passages("a"))
    french_prompt = "In French: {text}"
    extraction.export_batch_requests(spark, data_dir, out, prompt=french_prompt)
    french_results_path = results(spark, out, lambda prompt: "bonjour")
    extraction.export_batch_requests(spark, data_dir, out)
    imported_df = extraction.import_batch_results(
        spark, data_dir, french_results_path, out
    )
    assert_rows_equal(imported_df.select("origin", "response"), [("pending", None)])
    assert extraction.export_batch_requests(spark, data_dir, out).count() == 1
    assert extraction.export_batch_requests(
        spark, data_dir, out, prompt=french_prompt
    ).isEmpty()
    inputs = Inputs(spark, data_dir)
    model = create_model_responder(
        inputs, Outputs(spark, out), prompts={"context": french_prompt}
    )
    assert column(extract_context(inputs["passages"], model), "context") == ["bonjour"]


def test_build_update_and_release_link_entities_via_services(spark, tmp_path, out):
    verdicts = [("verify_drug", "a|a", "TRUE"), ("verify_disease", "flu|flu", "TRUE")]
    disease_lists = [
        ("indication", sha256_hex(text), text) for text in ("flu|down", "gout")
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        label_archives=[label(1, "a", "flu|down")],
        replies=make_ok_log_rows(
            *disease_lists, *verdicts, ("choose_disease", "gout", "search:gout")
        ),
        graph_edges=[("mine", "lookup:a+", "lookup:flu+")],
    )

    def respond(call):
        if call.request == "down":
            raise TimeoutError("made-up outage")
        if call.task == "normalize":
            return json.dumps(
                {call.request: {"id": {"identifier": f"{call.request}+"}}}
            )
        curie = f"{call.task.partition('_')[0]}:{call.request}"
        return json.dumps(
            [{"curie": "no:label"}, {"curie": curie, "label": call.request}]
        )

    spy = BackendSpy(tmp_path)
    settings = BuildSettings(("FDA",))
    policy = CallPolicy(attempts=5, backoff_seconds=0, per_minute=None)
    options = {"settings": settings, "policy": policy, "services": spy.on(respond)}
    builds.full_build(spark, data_dir, out, **options)
    initial_requests = spy.requests()
    append_parquet_file(data_dir, "label_archives", [label(2, "a", "gout")])
    with pytest.raises(ValueError, match="linked through services"):
        builds.update_build(spark, data_dir, out, settings)

    builds.release_from_sources(spark, data_dir, out, graphs={"m": "mine"}, **options)
    assert_rows_equal(
        builds.released_pairs(spark, out).select(
            "disease_id", "curie_drug", "curie_disease"
        ),
        [(f"{d}+", "lookup:a++", f"{d}++") for d in ("lookup:flu", "search:gout")],
    )
    assert_rows_equal(
        read_asset(spark, f"{out}/release", "novel_edges"),
        [("lookup:a+", "search:gout+")],
    )
    repeated_calls = {
        call: n for call, n in to_row_multiset(spy.requests()).items() if n > 1
    }
    assert initial_requests.count(("lookup_disease", "down")) == 5
    assert repeated_calls == {("lookup_disease", "down"): 10}
    changes_df = builds.update_build(spark, data_dir, out, settings, relink=True)
    assert column(changes_df, "change_kind") == ["removed"] * 2


def test_offline_build_reruns_search_only_when_lexicon_changes(
    spark, tmp_path, out, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "tables",
        label_archives=[label(1, "a", "for flu")],
        lexicon=[("M:1", "flu", "flu", "disease")],
        replies=make_ok_log_rows(("indication", sha256_hex("for flu"), "flu")),
    )
    search_calls = record_calls(monkeypatch, lookup, "prefix_matches")

    def resume_build():
        results_path = results(spark, out, lambda prompt: "FALSE")
        return set(
            column(
                offline.offline_build(spark, data_dir, out, results_path, SETTINGS),
                "task",
            )
        )

    offline.offline_build(spark, data_dir, out, None, SETTINGS)
    assert (
        resume_build() == {"verify_disease", "choose_disease"}
        and len(search_calls) == 1
    )
    append_parquet_file(data_dir, "lexicon", [("A:1", "a", "a", "drug")])
    assert "verify_drug" in resume_build() and len(search_calls) == 2


def test_custom_prompts_are_looked_up_once_per_distinct_value(
    spark, tmp_path, out, monkeypatch
):
    data_dir = write_tables(tmp_path / "tables", passages=passages(*"ab" * 20, None))
    offline.export_column_prompts(spark, data_dir, out, "Say")
    results_path = results(spark, out, lambda text: text[-1])
    ask_calls = record_calls(monkeypatch, Responder, "ask")
    annotated_df = offline.annotate_column(
        spark, data_dir, out, results_path, "said", "Say"
    )
    assert to_row_multiset(annotated_df.select("text", "said")) == {
        ("a", "a"): 20,
        ("b", "b"): 20,
        (None, None): 1,
    }
    assert [call[1].count() for call in ask_calls] == [2]
