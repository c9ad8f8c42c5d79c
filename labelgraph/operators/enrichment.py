"""Enrich rows with backend responses, deduplicating and caching requests to avoid repeat calls."""

from __future__ import annotations

import hashlib
import math
import posixpath
import threading
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    now,
    nvl2,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from labelgraph.operators.call_log import (
    CALL_KEYS,
    get_latest_answers,
    hash_replies_by_task,
    succeeded,
)
from labelgraph.operators.calling import REPLY_SCHEMA, Backend, CallPolicy, call_backend
from labelgraph.operators.joins import attach_salted, is_broadcast, apply_bloom_filter
from labelgraph.operators.questions import PROMPTS, Prompts, Question
from labelgraph.runtime import materialize, materialize_measured
from labelgraph.schemas import TABLES
from labelgraph.sources.access import can_reach
from labelgraph.sources.incremental import append_batch, find_batch, read_batches
from labelgraph.sources.journal import read_journal
from labelgraph.sources.stored import list_versions, next_folder, qualify_path

REQUEST_KEYS = ["_task", "_request"]
JOURNALS, REFUSALS = "journals", "refusals"


class Responder:
    """Caching client for a language model or name service, backed by a reply log.

    Without a `backend`, only logged replies are served. With one, every distinct request that has
    no successful reply is sent first, and the replies are appended to the table at `store`.
    Rows are joined only to persisted replies, so recomputation repeats no calls and a later run
    retries only failures. Spark tasks also write each completed call to a journal under the store,
    so a lost task or interrupted job repeats no calls, unless the store is accessible only through
    Spark. Retry-after responses are recorded there too and apply across tasks, batches and runs.

    Replies are keyed by task and request. A task whose template is overridden in `prompts` is
    logged as `TASK@DIGEST`, so answers are never reused across prompts. Use a new `store` for a
    new model.

    `index` is an optional bucketed table of `get_latest_answers` for the `recorded` log. It lets
    lookups avoid aggregating that log and shuffling its answers.
    """

    def __init__(
        self,
        recorded: DataFrame,
        backend: Backend | None = None,
        store: str | None = None,
        policy: CallPolicy = CallPolicy(),
        prompts: Prompts | None = None,
        index: DataFrame | None = None,
    ):
        if backend is not None and store is None:
            raise ValueError("a backend needs a store for its replies")
        self.recorded = recorded
        self.backend = backend
        self.store = store
        self.policy = policy
        self.prompts = {**PROMPTS, **(prompts or {})}
        self.index = index
        self.failed_tasks: set[str] = set()
        self._calling = threading.Lock()

    def stored(self) -> DataFrame:
        """Read the replies from the store."""
        return read_batches(self.recorded.sparkSession, self.store, TABLES["replies"])

    def log(self) -> DataFrame:
        """Return the union of the recorded and stored replies."""
        return self.recorded.unionByName(self.stored()) if self.store else self.recorded

    def given_replies(self) -> DataFrame:
        """Return the successful replies that are external inputs and may change between runs."""
        return (self.recorded if self.backend else self.log()).filter(succeeded())

    def stamp(self) -> dict[str, object]:
        """Return a fingerprint of `given_replies` for each task."""
        fingerprints = hash_replies_by_task(
            self.given_replies(), *map(self.logged_as, self.prompts)
        )
        return {task: fingerprints.get(self.logged_as(task)) for task in self.prompts}

    def logged_as(self, task: str) -> str:
        """Return the task's name in the log, with a digest suffix if it uses a custom prompt."""
        template = self.prompts.get(task)
        if template == PROMPTS.get(task):
            return task
        return f"{task}@{hashlib.sha256(template.encode()).hexdigest()[:12]}"

    def ask(
        self,
        rows: DataFrame,
        question: Question,
        answer_column: str = "answer",
        origin: str | None = None,
    ) -> DataFrame:
        """Add `answer_column` with the response to each row's request, or null if there is none.

        If `origin` is given, also add a column of that name with the value `cached` (cache hit),
        `called` (fetched by this call) or `error` (no response).
        """
        first_new_id = self._call_missing(rows, question) if self.backend else None
        answers = self._answers(question)
        # Null requests never match. Key them by partition id to avoid skew on a single join key.
        partition_id = spark_partition_id().cast("string")
        keyed = rows.withColumn("_request", question.request).withColumn(
            "_task", nvl2("_request", self._logged_task(question), partition_id)
        )
        if question.repeats and not all(map(is_broadcast, answers)):
            joined = attach_salted(keyed, REQUEST_KEYS, partial(_with_reply, answers))
        else:
            joined = _with_reply(answers, keyed)
        enriched = joined.withColumn(answer_column, col("_reply.response"))
        if origin:
            reply_id = col("_reply.reply_id")
            origin_expr = when(reply_id.isNull(), "error").when(
                reply_id >= lit(first_new_id), "called"
            )
            enriched = enriched.withColumn(origin, origin_expr.otherwise("cached"))
        return enriched.drop(*REQUEST_KEYS, "_reply")

    def open_requests(self, rows: DataFrame, question: Question) -> DataFrame:
        """Return `task, request, prompt` for each distinct request with no successful reply."""
        all_requests = rows.select(
            self._logged_task(question), question.request, question.prompt(self.prompts)
        ).toDF(*CALL_KEYS, "prompt")
        requests = all_requests.dropna(subset=CALL_KEYS).dropDuplicates(CALL_KEYS)
        for answers in self._answers(question):
            requests = requests.join(answers, CALL_KEYS, "left_anti")
        return requests

    def remember(self, task: str, results: DataFrame) -> None:
        """Append externally obtained replies to the store, skipping those already in the log.

        `results` has columns `reply_id, request, status, response`. It is deduplicated by request
        and status, keeping the highest id, or the greatest response if the ids are null.
        """
        self.remember_calls(results.withColumn("task", lit(self.logged_as(task))))

    def remember_calls(self, results: DataFrame) -> None:
        """Like `remember`, for results whose `task` column holds the logged task name."""
        latest_response = F.max(struct("reply_id", "response"))["response"].alias(
            "response"
        )
        incoming = (
            results.groupBy(*CALL_KEYS, "status")
            .agg(latest_response)
            .select(struct("*").alias("reply"))
        )
        with self._calling:
            log = apply_bloom_filter(self.log(), results, CALL_KEYS)
            existing = log.select(
                struct(*CALL_KEYS, "status", "response").alias("reply")
            )
            unmatched = incoming.join(existing, "reply", "left_anti").select("reply.*")
            new_replies, n_new = materialize_measured(unmatched, "replies", count("*"))
            if n_new:
                timing_columns = {
                    "replied_at": now(),
                    "latency_ms": lit(None).cast("int"),
                }
                self._store(new_replies.withColumns(timing_columns), self._next_id())

    def _answers(self, question: Question) -> list[DataFrame]:
        """Return the answer tables. If several contain a request, the latest reply applies."""
        tasks = list(map(self.logged_as, question.tasks))
        if self.index is None:
            return [get_latest_answers(self.log(), *tasks)]
        indexed = self.index.filter(col("task").isin(tasks))
        return (
            [indexed, get_latest_answers(self.stored(), *tasks)]
            if self.store
            else [indexed]
        )

    def _logged_task(self, question: Question) -> Column:
        cases = (
            when(question.task == task, self.logged_as(task)) for task in question.tasks
        )
        return coalesce(*cases)

    def _call_missing(self, rows: DataFrame, question: Question) -> int | None:
        """Send pending requests and store the replies. Return the first new `reply_id`, if any."""
        # Serialize concurrent steps so that their combined calls stay within the rate limit.
        with self._calling:
            self._recover()
            missing = self.open_requests(rows, question)
            pending, n_pending = materialize_measured(missing, "requests", count("*"))
            if n_pending == 0:
                return None
            first_id = next_id = self._next_id()
            for batch in split_into_batches(
                pending, math.ceil(n_pending / self.policy.instalment())
            ):
                replies = self._call(batch, next_id)
                last_id, n_succeeded = replies.agg(
                    F.max("reply_id"), count_if(succeeded())
                ).first()
                next_id, n_pending = (last_id or next_id) + 1, n_pending - n_succeeded
            if n_pending:
                self.failed_tasks.update(question.tasks)
        return first_id

    def _call(self, requests: DataFrame, first_id: int) -> DataFrame:
        spark = requests.sparkSession
        folder = qualify_path(
            spark, next_folder(spark, f"{self.store}/{JOURNALS}", uuid.uuid4().hex)
        )
        journal_path = folder if can_reach(folder) else None
        backoff_path = journal_path and qualify_path(spark, f"{self.store}/{REFUSALS}")
        replies = call_backend(
            requests, self.backend, self.policy, journal_path, backoff_path
        )
        return self._store(
            replies, first_id, journal_path and posixpath.basename(journal_path)
        )

    def _recover(self) -> None:
        """Replay an interrupted job's journal into the store. Only the latest can be unfinished."""
        spark = self.recorded.sparkSession
        for journal in list_versions(spark, f"{self.store}/{JOURNALS}")[:1]:
            if (
                find_batch(
                    spark, self.store, batch_name := posixpath.basename(journal.folder)
                )
                is None
            ):
                self._store(
                    read_journal(spark, journal.folder, REPLY_SCHEMA),
                    self._next_id(),
                    batch_name,
                )

    def _next_id(self) -> int:
        return self.log().agg(coalesce(F.max("reply_id"), lit(0)) + 1).first()[0]

    def _store(
        self, replies: DataFrame, first_id: int, batch_name: str | None = None
    ) -> DataFrame:
        reply_id = monotonically_increasing_id() + first_id
        return append_batch(
            replies.select(reply_id.alias("reply_id"), "*"), self.store, batch_name
        )


def _with_reply(answers: list[DataFrame], rows: DataFrame) -> DataFrame:
    """Add a `_reply` struct with the id and response of the latest answer to each row's request."""
    reply_columns = [f"_reply_{i}" for i in range(len(answers))]
    for column, table in zip(reply_columns, answers):
        replies = table.select(*CALL_KEYS, struct("reply_id", "response")).toDF(
            *REQUEST_KEYS, column
        )
        rows = rows.join(replies, REQUEST_KEYS, "left")
    return rows.withColumn("_reply", greatest(*reply_columns, lit(None))).drop(
        *reply_columns
    )


def split_into_batches(requests: DataFrame, n_batches: int) -> list[DataFrame]:
    """Hash-partition requests into similarly sized batches that each read only their own files."""
    if n_batches == 1:
        return [requests]
    with_batch_id = requests.withColumn(
        "instalment", pmod(xxhash64(*CALL_KEYS), n_batches)
    )
    partitioned = materialize(
        with_batch_id.repartition("instalment"), "instalments", "instalment"
    )
    return [
        partitioned.filter(col("instalment") == batch_id)
        for batch_id in range(n_batches)
    ]
