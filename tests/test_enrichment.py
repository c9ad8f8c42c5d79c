"""Tests for model and service calls. All backends, prompts and responses are synthetic."""

import io
import json
import time
from collections import Counter
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import input_file_name

from labelgraph.operators import calling, linking, questions
from labelgraph.operators.calling import Call, CallPolicy, HttpService
from labelgraph.operators.enrichment import Responder, split_into_batches
from labelgraph.queries import extraction
from labelgraph.queries import linking as linking_jobs
from labelgraph.queries.linking import link_through_services
from labelgraph.sources.folders import Outputs
from labelgraph.sources.stored import current_folder
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import (
    NEW_YEAR,
    assert_rows_equal,
    column,
    make_df,
    make_ok_log_rows,
    sha256_hex,
    table,
    write_tables,
)

NO_RETRY_OR_THROTTLE_POLICY = CallPolicy(attempts=1, per_minute=None)


class BackendSpy:
    """Wraps a backend and records its calls to a file, since they run in other processes."""

    def __init__(self, folder):
        self.file = folder / "calls.jsonl"
        self.file.touch()

    def on(self, handler):
        path = str(self.file)

        def backend(call):
            with open(path, "a") as file:
                file.write(json.dumps([*call, time.time()]) + "\n")
            return handler(call)

        return backend

    def calls(self):
        return [json.loads(line) for line in self.file.read_text().splitlines()]

    def requests(self):
        return sorted((task, request) for task, request, *_ in self.calls())


@pytest.fixture
def spy(tmp_path):
    return BackendSpy(tmp_path)


def ask(spark, responder, *names):
    df = make_df(spark, "name string", *names)
    return responder.ask(
        df, questions.build_task_question("lookup_drug", "name"), origin="origin"
    )


def passages(*texts, relation="indication"):
    return [
        (n, "FDA", relation, "Drug", text, NEW_YEAR) for n, text in enumerate(texts)
    ]


def test_requests_are_deduplicated_and_only_failures_are_resent(spark, spy, out):
    backend = spy.on(lambda call: {"new": "reply"}[call.prompt])
    log_df = table(spark, "replies", *make_ok_log_rows(("lookup_drug", "old", None)))
    names = ["new", "bad", "old", None] * 3
    first_df = ask(
        spark, Responder(log_df, backend, out, NO_RETRY_OR_THROTTLE_POLICY), *names
    )
    unchanged_rows = [
        ("bad", None, "error"),
        ("old", None, "cached"),
        (None, None, "error"),
    ]
    for _ in range(2):
        assert_rows_equal(first_df, [("new", "reply", "called"), *unchanged_rows] * 3)
    assert [request for _, request in spy.requests()] == ["bad", "new"]
    second_df = ask(
        spark, Responder(log_df, backend, out, NO_RETRY_OR_THROTTLE_POLICY), *names
    )
    assert_rows_equal(second_df, [("new", "reply", "cached"), *unchanged_rows] * 3)
    assert [request for _, request in spy.requests()] == ["bad", "bad", "new"]


def test_retries_respect_retry_after_header_and_are_logged(spark, spy, out):
    failures = ["busy"]

    def fail_once(_call):
        if failures:
            raise HTTPError("", 429, failures.pop(), {"Retry-After": "1"}, None)
        return "at last"

    responder = Responder(
        table(spark, "replies"),
        spy.on(fail_once),
        out,
        CallPolicy(backoff_seconds=0, per_minute=None),
    )
    assert_rows_equal(ask(spark, responder, "a"), [("a", "at last", "called")])
    assert column(responder.log().orderBy("reply_id"), "status") == ["error", "ok"]
    first_call_time, retry_time = (call[-1] for call in spy.calls())
    assert retry_time - first_call_time >= 1


def test_rate_limit_is_enforced_across_tasks_and_threads(spark, spy, out):
    policy = CallPolicy(tasks=2, threads=8, per_minute=1200)
    ask(
        spark,
        Responder(table(spark, "replies"), spy.on(lambda call: ""), out, policy),
        *map(str, range(42)),
    )
    call_times = [call[-1] for call in spy.calls()]
    assert len(call_times) == 42 and max(call_times) - min(call_times) > 1.9


def test_responses_are_written_in_batches(spark, spy, out):
    policy = CallPolicy(per_minute=None, calls_per_save=10)
    responder = Responder(
        table(spark, "replies"), spy.on(lambda call: call.prompt), out, policy
    )
    names = [str(n) for n in range(25)]
    assert_rows_equal(
        ask(spark, responder, *names), [(name, name, "called") for name in names]
    )
    assert len(list(Path(out, "parts").iterdir())) == 3
    assert len(spy.calls()) == len(set(column(responder.log(), "reply_id"))) == 25


def test_batches_are_sized_by_rate_limit_and_read_disjoint_files(spark):
    assert CallPolicy(per_minute=200).instalment() == 1000
    requests_df = spark.range(90).selectExpr("'task' AS task", "string(id) AS request")
    batches = [
        batch_df.withColumn("file", input_file_name())
        for batch_df in split_into_batches(requests_df, 3)
    ]
    files = [set(column(batch_df, "file")) for batch_df in batches]
    assert list(map(len, files)) == [1, 1, 1] and len(set.union(*files)) == 3
    assert sum(batch_df.count() for batch_df in batches) == 90


def test_cache_hit_requires_matching_prompt(spark, spy, out):
    log_df = table(
        spark, "replies", *make_ok_log_rows(("lookup_drug", "a", "recorded"))
    )
    expected = [
        ("1 a", "called"),
        ("2 a", "called"),
        ("1 a", "cached"),
        ("recorded", "cached"),
    ]
    for template, expected_result in zip(
        ["1 {name}", "2 {name}", "1 {name}", "{name}"], expected
    ):
        backend = spy.on(lambda call: call.prompt)
        responder = Responder(
            log_df, backend, out, NO_RETRY_OR_THROTTLE_POLICY, {"lookup_drug": template}
        )
        assert_rows_equal(ask(spark, responder, "a"), [("a", *expected_result)])


def test_invalid_config_raises_value_error(spark):
    with pytest.raises(ValueError, match="store"):
        Responder(table(spark, "replies"), backend=str)
    with pytest.raises(ValueError, match="attempts"):
        CallPolicy(attempts=0)


def test_names_are_url_encoded(monkeypatch):
    monkeypatch.setattr(
        calling.request, "urlopen", lambda url, timeout: io.BytesIO(url.encode())
    )
    service = HttpService({"lookup_drug": "https://search.example/?q={query}&n=30"})
    requested_url = service(Call("lookup_drug", "key", "a&b/é"))
    assert requested_url == "https://search.example/?q=a%26b%2F%C3%A9&n=30"


def test_candidate_selection_runs_only_for_unverified_names(spark, spy, out):
    lexicon_df = table(
        spark,
        "lexicon",
        ("D:1", "Flu", "flu", "disease"),
        ("D:2", "Gout", "gout", "disease"),
    )
    backend = spy.on(
        lambda call: {"flu|Flu": "TRUE", "gout": "D:2"}.get(call.request, "FALSE")
    )
    responder = Responder(
        table(spark, "replies"), backend, out, NO_RETRY_OR_THROTTLE_POLICY
    )
    names_df = make_df(
        spark,
        "entity_type string, name string",
        *(("disease", name) for name in ("flu", "gout", "rash")),
    )
    links_df = linking.link_entities(
        names_df, lexicon_df, table(spark, "equivalences"), responder
    )
    assert_rows_equal(
        links_df.select("name", "chosen_id"),
        [("flu", "D:1"), ("gout", "D:2"), ("rash", None)],
    )
    assert spy.requests() == [
        ("choose_disease", "gout"),
        ("verify_disease", "flu|Flu"),
        ("verify_disease", "gout|Gout"),
    ]
    assert spy.calls()[-1][2].endswith("1: D:2 (Gout)")


def test_enrichment_and_annotation_share_response_cache(spark, spy, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "tables", passages=passages("For flu.", "For flu.", "")
    )
    backend = spy.on(
        lambda call: {"indication": "flu", "context": "{}", "allergen": "TRUE"}[
            call.task
        ]
    )
    enriched_df = extraction.enrich_passages(
        spark, data_dir, backend, out, NO_RETRY_OR_THROTTLE_POLICY
    )
    assert_rows_equal(
        enriched_df, [(n, sha256_hex("For flu."), "called", "flu") for n in (0, 1)]
    )
    annotated_df = extraction.annotate_passages(
        spark, data_dir, backend, out, NO_RETRY_OR_THROTTLE_POLICY
    ).drop("passage_id", "relation")
    assert_rows_equal(
        annotated_df,
        [("found", 1, "flu", "{}", True, None)] * 2
        + [("missing", 0, None, None, True, None)],
    )
    assert [task for task, _ in spy.requests()] == [
        "allergen",
        "context",
        "diagnostic",
        "indication",
    ]


def test_service_failures_are_distinguished_from_unknown_names(spark, tmp_path, out):
    responses = {
        "drug": '[{"curie": "A:1", "label": "a"}, {"curie": "A:9"}]',
        "A:1": '{"A:1": {"id": {"identifier": "B:1", "label": "b"}}}',
        "flu": "[]",
        "gout": '[{"curie": "A:2"}]',
        "A:2": '{"A:2": null}',
        "rash": '[{"curie": "A:3"}]',
    }
    log_rows = make_ok_log_rows(("indication", "key", "flu|gout|rash|mumps"))
    data_dir = write_tables(
        tmp_path / "tables", passages=passages("text"), replies=log_rows
    )
    links_df = link_through_services(
        spark,
        data_dir,
        lambda call: responses[call.prompt],
        out,
        NO_RETRY_OR_THROTTLE_POLICY,
    )
    assert_rows_equal(
        links_df.select("name", "final_id", "status"),
        [
            ("drug", "B:1", "ok"),
            ("flu", None, "no_candidate"),
            ("gout", None, "not_normalized"),
            ("rash", None, "normalize_failed"),
            ("mumps", None, "lookup_failed"),
        ],
    )


def test_batch_files_contain_each_pending_request_once(spark, tmp_path, out):
    texts = [*filter(None, EDGE_CASE_TEXTS), *map(str, range(2500))]
    log_rows = make_ok_log_rows(("context", sha256_hex("done"), None))
    data_dir = write_tables(
        tmp_path / "tables",
        passages=passages(*texts, *EDGE_CASE_TEXTS, "done"),
        replies=log_rows,
    )
    for _ in range(2):
        requests_df = extraction.export_batch_requests(spark, data_dir, out)
    prompts = [
        (sha256_hex(text), f"Describe each indication as JSON.\n\nInput: {text}")
        for text in texts
    ]
    assert_rows_equal(requests_df.drop("batch"), prompts)
    files = Path(current_folder(spark, f"{out}/requests")).glob("part-*")
    line_counts = {file.name: file.read_bytes().count(b"\n") for file in files}
    assert (
        Counter(line_counts) == Counter(column(requests_df, "batch"))
        and max(line_counts.values()) == 1000
    )


def test_batch_results_are_joined_by_key_and_malformed_lines_quarantined(
    spark, tmp_path, out
):
    def make_line(reply_id, text, status):
        return json.dumps(
            {
                "reply_id": reply_id,
                "request": sha256_hex(text),
                "status": status,
                "response": f"r\n{reply_id}",
            }
        )

    valid_lines = [
        make_line(3, "a", "error"),
        make_line(2, "a", "ok"),
        make_line(2, "a", "ok"),
        make_line(1, "a", "ok"),
        make_line(4, "b", "error"),
    ]
    malformed_lines = [
        make_line(5, "c", "ok")[:-1],
        make_line(6, "c", "ok") + "x",
        '{"reply_id": "x"}',
        "[]",
    ]
    (tmp_path / "results").mkdir()
    (tmp_path / "results" / "0.jsonl").write_text(
        "\n".join([*valid_lines, "", *malformed_lines, make_line(7, "other", "ok")])
    )
    data_dir = write_tables(tmp_path / "tables", passages=passages("a", "b", "c"))
    joined_df = extraction.attach_batch_results(
        spark, data_dir, str(tmp_path / "results"), out
    )
    assert_rows_equal(
        joined_df,
        [
            (0, "ok", 2, "r\n2", 3),
            (1, "error", None, None, 1),
            (2, "error", None, None, 0),
        ],
    )
    assert sorted(
        column(Outputs(spark, out).read("unreadable_lines"), "line")
    ) == sorted(malformed_lines)
    assert_rows_equal(
        Outputs(spark, out).read("resubmit"),
        [(sha256_hex("b"), 1), (sha256_hex("c"), 0)],
    )


def test_finish_batch_ingests_context_and_does_not_reexport_completed_requests(
    spark, tmp_path, out
):
    response = '{"context": [{"stage": "I"}]}'
    content = {"parts": [{"text": response[:9]}, {"text": response[9:]}]}
    results = [
        {"key": sha256_hex("a"), "response": response},
        {
            "key": sha256_hex("b"),
            "status": "",
            "response": {"candidates": [{"content": content}]},
        },
        {"key": sha256_hex("c"), "request": {"contents": []}, "error": {"code": 429}},
        {"key": "stray", "response": response},
    ]
    results_path = tmp_path / "results.jsonl"
    results_path.write_text(
        "\n".join([*map(json.dumps, results), json.dumps(results[0]), '{"key": "'])
    )
    data_dir = write_tables(tmp_path / "tables", passages=passages(*"abcd"))
    extraction.export_batch_requests(spark, data_dir, out)
    expected = [(n, "batch", response, 1, False) for n in (0, 1)]
    expected += [(n, "pending", None, 0, True) for n in (2, 3)]
    for _ in range(2):
        result_df = extraction.finish_batch(spark, data_dir, str(results_path), out)
        assert_rows_equal(result_df.drop("request_key"), expected)
        assert len(list(Path(out, "replies", "parts").iterdir())) == 1
        reasons = column(Outputs(spark, out).read("rejected_results"), "reason")
        assert sorted(reasons) == ["unknown_key", "unreadable"]


def test_json_parsing_allows_duplicate_keys_but_rejects_trailing_content(
    spark, tmp_path
):
    log_rows = make_ok_log_rows(
        ("lookup_drug", "a", '[{"curie":"A:1","label":"a","x":1,"x":2}]'),
        ("lookup_drug", "b", '[{"curie":"A:1"}],"end of the framed text"] junk'),
        ("normalize", "A:1", '{"x":1,"x":2,"A:1":{"id":{"identifier":"B:1"}}}'),
        ("context", sha256_hex("t"), '{"context":[{"stage":"I","stage":"II"}]}'),
    )
    data_dir = write_tables(tmp_path, passages=passages("t"), replies=log_rows)
    assert_rows_equal(
        linking_jobs.parse_lookup_replies(spark, data_dir),
        [("drug", "a", 1, "ok", "A:1", "a"), ("drug", "b", 0, "error", None, None)],
    )
    assert_rows_equal(
        linking_jobs.parse_normalizer_replies(spark, data_dir),
        [("A:1", "ok", "B:1", None)],
    )
    assert_rows_equal(
        extraction.clinical_context(spark, data_dir),
        [(0, 0, 0, "stage", None, None, "II")],
    )


def test_unparsable_context_is_quarantined_unmodified(spark, tmp_path, out):
    log_rows = make_ok_log_rows(
        ("context", sha256_hex("a"), '{"context": [{"stage": "I"}]}'),
        ("context", sha256_hex("b"), " [{ "),
    )
    data_dir = write_tables(
        tmp_path / "tables", passages=passages("a", "b", "b"), replies=log_rows
    )
    assert_rows_equal(
        extraction.clinical_context(spark, data_dir, out),
        [(0, 0, 0, "stage", None, None, "I")],
    )
    assert_rows_equal(
        Outputs(spark, out).read("unparsable_context"), [(sha256_hex("b"), " [{ ")]
    )
