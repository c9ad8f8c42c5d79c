"""Remote backend calls from Spark tasks, with rate limiting, retries and journaling."""

from __future__ import annotations

import math
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import itemgetter
from typing import NamedTuple
from urllib import parse, request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelgraph.operators.pacing import RateLimiter, parse_retry_after
from labelgraph.schemas import TABLES
from labelgraph.sources.journal import PartitionStatusStore, TaskJournal

REPLY_SCHEMA = StructType(
    [field for field in TABLES["replies"] if field.name != "reply_id"]
)


class Call(NamedTuple):
    """Backend input: the prompt and the key under which its reply is logged."""

    task: str
    request: str
    prompt: str


Backend = Callable[[Call], str]


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, rate limit and retry settings for a backend.

    At most `tasks * threads` calls are in flight at once. At most `per_minute` calls, including
    retries, start per minute across the cluster; fewer while the backend is throttling. Replies are
    saved to the log in batches of `per_minute * minutes_per_save` requests, up to `calls_per_save`.
    """

    attempts: int = 3
    backoff_seconds: float = 1.0
    tasks: int = 2
    threads: int = 5
    per_minute: float | None = 200
    calls_per_save: int = 100_000
    minutes_per_save: float = 5

    def __post_init__(self):
        if min(self.attempts, self.tasks, self.threads, self.calls_per_save) < 1:
            raise ValueError(
                "attempts, tasks, threads and calls_per_save must be at least 1"
            )
        if self.per_minute is not None and self.per_minute <= 0:
            raise ValueError("per_minute must be positive, or None for no limit")

    def instalment(self) -> int:
        """Return the batch size: the number of requests sent between saves."""
        interval_quota = (
            self.per_minute * self.minutes_per_save if self.per_minute else math.inf
        )
        return max(int(min(self.calls_per_save, interval_quota)), 1)


@dataclass(frozen=True)
class HttpService:
    """HTTP backend with one URL template per task, where `{query}` is the URL-encoded prompt."""

    urls: Mapping[str, str]
    timeout_seconds: float = 30

    def __call__(self, call: Call) -> str:
        url = self.urls[call.task].format(query=parse.quote(call.prompt, safe=""))
        with request.urlopen(url, timeout=self.timeout_seconds) as response:
            return response.read().decode()


def _attempt_call(backend: Backend, call: Call, rate_limiter: RateLimiter) -> dict:
    start_time, status = rate_limiter.wait(), "ok"
    try:
        response = backend(call)
        rate_limiter.succeeded()
    except Exception as error:
        status, response = "error", f"{type(error).__name__}: {error}"
        if (retry_after := parse_retry_after(error)) is not None:
            rate_limiter.refused(start_time, retry_after)
    return {
        "task": call.task,
        "request": call.request,
        "status": status,
        "response": (
            None
            if response is None
            else str(response).encode(errors="replace").decode()
        ),
        "replied_at": datetime.now(UTC),
        "latency_ms": int((time.monotonic() - start_time) * 1000),
    }


class _PartitionCaller:
    """Executes one Spark task's calls, resuming from the journal of its previous attempts."""

    def __init__(
        self,
        backend: Backend,
        policy: CallPolicy,
        journal: TaskJournal | None,
        status_store: PartitionStatusStore | None,
    ):
        self.backend = backend
        self.policy = policy
        self.journal = journal
        self.pacer = RateLimiter(
            60 * policy.tasks / policy.per_minute if policy.per_minute else 0,
            status_store,
        )
        self.earlier = defaultdict(list)
        for row in sorted(
            journal.earlier() if journal else [], key=itemgetter("replied_at")
        ):
            row["replied_at"] = datetime.fromisoformat(row["replied_at"])
            self.earlier[row["task"], row["request"]].append(row)

    def log_of(self, call: Call) -> list[dict]:
        """Execute the call, retrying with exponential backoff, and return one row per attempt."""
        log = self.earlier.pop((call.task, call.request), [])
        while len(log) < self.policy.attempts and all(
            row["status"] != "ok" for row in log
        ):
            if log:
                time.sleep(self.policy.backoff_seconds * 2 ** (len(log) - 1))
            log.append(_attempt_call(self.backend, call, self.pacer))
            if self.journal:
                self.journal.add(log[-1])
        return log


def call_backend(
    requests: DataFrame,
    backend: Backend,
    policy: CallPolicy,
    journal_dir: str | None = None,
    refusals: str | None = None,
) -> DataFrame:
    """Send each `task, request, prompt` row to the backend and log every attempt.

    A failure becomes a row with status `error`. Each attempt is written immediately to
    `journal_dir`, which must be a new directory, so a retried Spark task repeats only the calls
    that were in flight. Without a journal, calls are repeated whenever Spark recomputes the result.
    Tasks of this and later jobs share the backend's Retry-After state in the `refusals` directory.
    """
    arrow_schema = to_arrow_schema(REPLY_SCHEMA)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        journal_context = (
            closing(TaskJournal(journal_dir)) if journal_dir else nullcontext()
        )
        with journal_context as journal, ThreadPoolExecutor(policy.threads) as pool:
            caller = _PartitionCaller(
                backend,
                policy,
                journal,
                PartitionStatusStore(refusals) if refusals else None,
            )
            for batch in batches:
                logs = pool.map(
                    caller.log_of, (Call(**row) for row in batch.to_pylist())
                )
                yield pa.RecordBatch.from_pylist(
                    [row for log in logs for row in log], arrow_schema
                )

    partitioned = requests.select(*Call._fields).repartition(
        policy.tasks, "task", "request"
    )
    return partitioned.mapInArrow(process_partition, REPLY_SCHEMA)
