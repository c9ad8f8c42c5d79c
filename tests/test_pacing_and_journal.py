"""Tests for rate limiting and call journal recovery, using fake backends."""

import os
import time
from email.utils import formatdate
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import numpy as np
import pytest
from pyspark import TaskContext

from labelgraph.operators import pacing
from labelgraph.operators.calling import CallPolicy, call_backend
from labelgraph.operators.enrichment import Responder
from labelgraph.sources import journal
from tests.support import assert_rows_equal, column, table
from tests.test_enrichment import BackendSpy, ask

SEQUENTIAL_POLICY = CallPolicy(
    attempts=2, backoff_seconds=0, tasks=1, threads=1, per_minute=None
)


def make_crashing_backend(crash_after, spy):
    """Return a backend that raises on request "0" and crashes once after `crash_after` calls."""
    call_log_path = str(spy.file)
    crash_marker = f"{spy.file}.died"
    respond = spy.on(lambda call: str(1 / int(call.request)))

    def backend(call):
        if Path(call_log_path).read_text().count(
            "\n"
        ) == crash_after and not os.path.exists(crash_marker):
            Path(crash_marker).touch()
            os._exit(1)
        return respond(call)

    return backend


@pytest.fixture
def clock(monkeypatch):
    """Patch the rate limiters with a fake clock that advances on sleep, not in real time."""
    clock = SimpleNamespace(now=0.0)
    clock.monotonic = lambda: clock.now
    clock.time = lambda: clock.now + 1000
    clock.sleep = lambda seconds: setattr(clock, "now", clock.now + seconds)
    monkeypatch.setattr(pacing, "time", clock)
    return clock


def test_parse_retry_after_distinguishes_throttling_from_other_errors():
    def get_retry_delay(code, **headers):
        return pacing.parse_retry_after(HTTPError("", code, "", headers, None))

    assert [
        get_retry_delay(500),
        get_retry_delay(429),
        get_retry_delay(403, **{"Retry-After": "1.5"}),
    ] == [None, 0, 1.5]
    assert (
        58
        < get_retry_delay(
            503, **{"Retry-After": formatdate(time.time() + 60, usegmt=True)}
        )
        <= 60
    )
    assert pacing.parse_retry_after(TimeoutError()) is None


def test_concurrent_throttled_calls_halve_rate_once(clock):
    limiter = pacing.RateLimiter(1)
    for started_at in [limiter.wait() for _ in range(3)]:
        limiter.refused(started_at, 10)
    assert [limiter.wait(), limiter.wait()] == [12, 14]
    limiter.refused(14, 0)
    assert [limiter.wait(), limiter.wait()] == [18, 22]


def test_throttling_slows_other_limiters_once_and_decays_over_time(clock):
    events = []
    event_store = SimpleNamespace(post=events.append, read=events.copy)
    first = pacing.RateLimiter(1, event_store)
    second = pacing.RateLimiter(1, event_store)
    first_started_at = first.wait()
    second_started_at = second.wait()
    first.refused(first_started_at, 10)
    assert [second.wait(), second.wait()] == [10, 12]
    second.refused(second_started_at, 0)
    assert second.interval == 2
    for clock.now, interval in [(13, 2), (19, 1.5), (60, 1)]:
        new_limiter = pacing.RateLimiter(1, event_store)
        assert new_limiter.wait() >= 14 and new_limiter.interval == pytest.approx(
            interval
        )


def test_throttling_in_one_task_pauses_other_tasks(spark, tmp_path, out):
    spy = BackendSpy(tmp_path)
    throttle_marker = tmp_path / "refused"

    def respond(call):
        if call.request == "0":
            throttle_marker.write_text(str(time.time()))
            raise HTTPError("", 429, "busy", {"Retry-After": "4"}, None)
        while (
            not throttle_marker.exists()
            and TaskContext.get().partitionId() != throttled_partition
        ):
            time.sleep(0.05)
        return "done"

    requests = spark.range(120).selectExpr(
        "'t' AS task", "string(id) AS request", "'' AS prompt"
    )
    throttled_partition = spark.sql("SELECT pmod(hash('t', '0'), 2)").first()[0]
    policy = CallPolicy(attempts=1, tasks=2, threads=1, per_minute=2400)
    replies = call_backend(
        requests, spy.on(respond), policy, refusals=Path(out).as_uri()
    )
    assert column(replies, "status").count("ok") == 119
    elapsed = np.array([call[-1] for call in spy.calls()]) - float(
        throttle_marker.read_text()
    )
    assert not any((elapsed > 2) & (elapsed < 3.9)) and any(elapsed > 4)


def test_new_run_honors_retry_after_from_previous_run(spark, tmp_path, out):
    spy = BackendSpy(tmp_path)

    def respond(call):
        if call.request == "a":
            raise HTTPError("", 429, "busy", {"Retry-After": "8"}, None)
        return "done"

    for name in "ab":
        policy = CallPolicy(attempts=1, per_minute=None)
        ask(
            spark,
            Responder(table(spark, "replies"), spy.on(respond), out, policy),
            name,
        )
    throttled_at, next_call_at = (call[-1] for call in spy.calls())
    assert next_call_at - throttled_at > 7.9


def test_rate_drops_after_throttling_then_recovers(spark, tmp_path, out):
    spy = BackendSpy(tmp_path)
    throttle_flags = [False] * 80 + [True] * 4 + [False] * 5

    def respond(_call):
        if throttle_flags.pop():
            raise HTTPError("", 429, "busy", {"Retry-After": "0"}, None)
        return "done"

    policy = CallPolicy(
        attempts=5, backoff_seconds=0, tasks=1, threads=1, per_minute=6000
    )
    responder = Responder(table(spark, "replies"), spy.on(respond), out, policy)
    assert set(column(ask(spark, responder, *map(str, range(60))), "answer")) == {
        "done"
    }
    intervals = np.diff([call[-1] for call in spy.calls()])
    assert (
        np.median(intervals[9:14]) > 0.1 and 0.009 < np.median(intervals[-15:]) < 0.05
    )


@pytest.mark.parametrize("open_files_show_in", [journal.SHOWS_OPEN_FILES, ()])
def test_task_retry_skips_completed_calls(
    spark, tmp_path, monkeypatch, open_files_show_in
):
    monkeypatch.setattr(journal, "SHOWS_OPEN_FILES", open_files_show_in)
    spy = BackendSpy(tmp_path)
    journal_dir = tmp_path / "journal"
    requests = spark.range(20).selectExpr(
        "'t' AS task", "string(id) AS request", "'' AS prompt"
    )
    replies = call_backend(
        requests,
        make_crashing_backend(12, spy),
        SEQUENTIAL_POLICY,
        journal_dir.as_uri(),
    )
    with pytest.raises(Exception, match="crashed"):
        replies.collect()
    with next(journal_dir.rglob("*.jsonl")).open("a") as file:
        file.write('{"task": "t", "request": "cut sh')
    expected = [("0", "error")] * 2 + [(str(n), "ok") for n in range(1, 20)]
    assert_rows_equal(replies.select("request", "status"), expected)
    assert spy.requests() == sorted(("t", request) for request, _ in expected)


def test_restarted_job_skips_completed_calls(spark, tmp_path, out):
    spy = BackendSpy(tmp_path)
    names = [str(n) for n in range(1, 21)]

    def make_responder():
        return Responder(
            table(spark, "replies"),
            make_crashing_backend(12, spy),
            out,
            SEQUENTIAL_POLICY,
        )

    with pytest.raises(Exception, match="crashed"):
        ask(spark, make_responder(), *names)
    assert make_responder().log().isEmpty()
    with next(Path(out).rglob("*.jsonl")).open("a") as file:
        file.write(
            '{"task": "lookup_drug", "request": "cut", "status": "ok", "response": "sh'
        )
    for _ in range(2):
        answers = ask(spark, make_responder(), *names).drop("origin")
        assert_rows_equal(answers, [(name, str(1 / int(name))) for name in names])
    assert (
        len(spy.calls())
        == make_responder().log().filter("replied_at IS NOT NULL").count()
        == 20
    )
    assert len(set(column(make_responder().log(), "reply_id"))) == 20


def test_throttling_exactly_halves_observed_rate_of_unlimited_task(clock):
    limiter = pacing.RateLimiter(0)
    for _ in range(200):
        clock.sleep(0.0001)
        started_at = limiter.wait()
    limiter.refused(started_at, 0)
    assert limiter.wait() - started_at == pytest.approx(0.0002)
