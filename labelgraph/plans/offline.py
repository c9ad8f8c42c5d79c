"""Offline batch inference: export model requests to files and import the results in a later run.

A ledger records each exported request by key, along with the task that identifies its prompt.
Results are stored under the task recorded for their key, so they are never reused across prompts.
"""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    nvl2,
    when,
)

from labelgraph.functions.text import sha256_hex
from labelgraph.operators.call_log import CALL_KEYS, get_latest_answers
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.joins import among, attach, apply_bloom_filter, union_tables
from labelgraph.operators.questions import Question
from labelgraph.runtime import materialize, materialize_measured, side_by_side
from labelgraph.schemas import INT, STRING, struct
from labelgraph.sources import batch_files
from labelgraph.sources.folders import Outputs
from labelgraph.sources.incremental import append_batch, get_latest_batch, read_batches

LEDGER_SCHEMA = struct(
    request_key=STRING, task=STRING, request=STRING, round_no=INT, prompt=STRING
)

# Round number by task name prefix. Each round depends on the answers from the previous one.
ROUNDS = {"indication": 1, "contraindication": 1, "verify": 2, "choose": 3}
LAST_ROUND = 4

# These tables are mostly hex digests, which the default codec does not compress.
CODEC = "zstd"


def request_key() -> Column:
    """Return the export key: a SHA-256 hash of the row's `task` and `request`."""
    return sha256_hex(concat_ws("\n", *CALL_KEYS)).alias("request_key")


class OfflineBatches:
    """Manages an output folder's offline requests and imports answers into the `model` store."""

    def __init__(self, outputs: Outputs, model: Responder, ledger_name: str):
        self.outputs = outputs
        self.model = model
        self._ledger = outputs.path(ledger_name)

    def ledger(self) -> DataFrame:
        """Read the ledger, which has one row per exported request."""
        return read_batches(self.outputs.spark, self._ledger, LEDGER_SCHEMA)

    def export(self, requests: DataFrame) -> None:
        """Overwrite the `requests` files with the given distinct `task, request, prompt` rows."""
        existing = self.ledger().select(*CALL_KEYS, lit(True).alias("known"))
        flagged = union_tables(
            [self.ledger().limit(0), requests.join(existing, CALL_KEYS, "left")]
        )
        keyed = flagged.withColumn("request_key", request_key())
        new_count_expr = count_if(isnull("known"))
        keyed, n_new = materialize_measured(
            keyed, "requests", new_count_expr, codec=CODEC
        )
        batch_files.export_requests(keyed, self.outputs.path("requests"))
        if n_new:
            new_requests = keyed.filter("known IS NULL").select(LEDGER_SCHEMA.names)
            append_batch(new_requests, self._ledger, codec=CODEC)

    def import_results(self, folder: str) -> None:
        """Import result files, writing unreadable or unmatched lines to `rejected_results`."""
        lines = batch_files.read_results(self.outputs.spark, folder)
        join_keys = ["request_key"]
        lines = materialize(
            lines.withColumnRenamed("request", *join_keys), "results", codec=CODEC
        )
        readable = lines.filter("readable")
        exported = apply_bloom_filter(
            self.ledger().select(*join_keys, *CALL_KEYS), readable, join_keys
        )
        joined = attach(readable.drop("file_name", "line"), exported, join_keys)
        joined = joined.withColumn(*join_keys, when(isnull("task"), col(*join_keys)))
        results = materialize(joined, "results", codec=CODEC)
        unmatched = among(readable, results.filter("task IS NULL"), join_keys)
        rejected = union_tables([lines.filter("NOT readable"), unmatched])
        side_by_side(
            self.outputs.spark,
            lambda: self.model.remember_calls(results.filter("task IS NOT NULL")),
            lambda: self.outputs.save(
                "rejected_results", batch_files.add_rejection_reason(rejected)
            ),
        )

    def awaited(self) -> DataFrame | None:
        """Return the latest batch of exported requests if none has a result yet, else None."""
        latest_batch = get_latest_batch(self.outputs.spark, self._ledger)
        if latest_batch is None:
            return None
        requests = (
            self.outputs.spark.read.schema(LEDGER_SCHEMA)
            .parquet(latest_batch.folder)
            .select(CALL_KEYS)
        )
        return (
            requests
            if among(self.model.stored(), requests, CALL_KEYS).isEmpty()
            else None
        )

    def account(self) -> DataFrame:
        """Return each request's `round_no`, `response` and `status` (`ok`, `pending` or `error`).

        The ledger's `request_key` and `prompt` columns are omitted.
        """
        pending = self.awaited() or self.ledger().select(CALL_KEYS).limit(0)
        flagged = self.ledger().join(
            pending.withColumn("status", lit("pending")), CALL_KEYS, "left"
        )
        status = nvl2("reply_id", lit("ok"), coalesce("status", lit("error")))
        with_answers = flagged.join(
            get_latest_answers(self.model.log()), CALL_KEYS, "left"
        )
        return with_answers.select(
            *CALL_KEYS, "round_no", status.alias("status"), "response"
        )


class PendingAnswersError(Exception):
    """Raised when a step cannot continue until its requests are exported and answered."""


class OfflineModel(Responder):
    """Responder that queues unexported requests and raises `PendingAnswersError` for them.

    A previously exported request is treated as failed until its answer is imported.
    """

    def __init__(self, model: Responder, exported: DataFrame):
        super().__init__(model.recorded, store=model.store, prompts=model.prompts)
        self.index = model.index
        self.wanted: list[DataFrame] = []
        self._exported = exported
        # This path outlives the interrupted step's scratch space.
        self._pending = Outputs(model.recorded.sparkSession).path("wanted")
        self._gathering = threading.Lock()

    def ask(
        self,
        rows: DataFrame,
        question: Question,
        answer: str = "answer",
        origin: str | None = None,
    ) -> DataFrame:
        exported = self._exported.filter(
            col("task").isin(*map(self.logged_as, question.tasks))
        )
        unexported = self.open_requests(rows, question).join(
            exported, CALL_KEYS, "left_anti"
        )
        new_requests, n_new = materialize_measured(
            unexported, "requests", count("*"), codec=CODEC
        )
        if n_new == 0:
            return super().ask(rows, question, answer, origin)
        round_no = lit(ROUNDS.get(question.tasks[0].partition("_")[0], LAST_ROUND))
        new_requests = new_requests.withColumn("round_no", round_no)
        with self._gathering:
            self.wanted.append(append_batch(new_requests, self._pending, codec=CODEC))
        raise PendingAnswersError(question.tasks)
