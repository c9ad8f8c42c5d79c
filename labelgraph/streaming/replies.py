"""Answer cache, passage status and service health tables built from the streaming call log."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    lit,
    map_values,
    map_zip_with,
    pmod,
    try_divide,
    when,
)

from labelgraph.functions.time import HOUR, MINUTE, floor_time
from labelgraph.operators.call_log import CALL_KEYS, successful_reply, succeeded
from labelgraph.operators.context import with_request_key
from labelgraph.operators.joins import attach, union_tables
from labelgraph.runtime import side_by_side
from labelgraph.schemas import RELATIONS
from labelgraph.sources.folders import Outputs
from labelgraph.sources.incremental import MergeRules
from labelgraph.streaming.base import StreamedTable

REPLY_FIELD = "reply struct<reply_id: bigint, response: string>"
CALL_BUCKET_KEY = [*CALL_KEYS, "bucket"]
CALL_BUCKET_SCHEMA = "task string, request string, bucket int"


class CallTable(StreamedTable):
    """Base class for tables that deduplicate redelivered calls, counting each `reply_id` once."""

    seen_rules = MergeRules(
        "reply_id bigint, batch bigint", ["reply_id"], {"batch": F.min}
    )

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.seen = self.side_table("seen", self.seen_rules)

    @abstractmethod
    def changes(self, calls: DataFrame) -> DataFrame:
        """Build the rows to upsert from new calls, which have per-row `n_calls` and `n_errors`."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        calls = batch.distinct()
        if batch_id > 0:
            # IDs increase over time, so filtering on the batch's ID range skips nearly all files.
            min_id, max_id = batch.agg(F.min("reply_id"), F.max("reply_id")).first()
            seen_filter = col("reply_id").between(min_id, max_id) & (
                col("batch") < batch_id
            )
            calls = calls.join(
                self.seen.read_uncombined().filter(seen_filter), "reply_id", "left_anti"
            )
        call_counts = calls.withColumns(
            {"n_calls": lit(1), "n_errors": (~succeeded()).cast("int")}
        )
        reply_ids = batch.select("reply_id", lit(batch_id).cast("long").alias("batch"))
        side_by_side(
            batch.sparkSession,
            lambda: self.table.merge(self.changes(call_counts), batch_id),
            lambda: self.seen.merge(reply_ids, batch_id),
        )


class AnswerCache(CallTable):
    """The latest answer and attempt counts per request. Errors never overwrite an answer."""

    name = "answers"
    rules = MergeRules(
        schema=f"task string, request string, {REPLY_FIELD}, n_attempts bigint, n_errors bigint",
        keys=CALL_KEYS,
        aggregates={"reply": F.max, "n_attempts": F.sum, "n_errors": F.sum},
    )

    def prepare(self, replies: DataFrame) -> DataFrame:
        return replies.select("reply_id", *CALL_KEYS, "status", "response")

    def changes(self, calls: DataFrame) -> DataFrame:
        return calls.withColumn("reply", successful_reply()).withColumnRenamed(
            "n_calls", "n_attempts"
        )

    def read(self) -> DataFrame:
        answered = col("reply").isNotNull().alias("answered")
        return self.table.read().select(
            *CALL_KEYS, answered, "reply.*", "n_attempts", "n_errors"
        )


def _sum_maps_by_key(column: str) -> Column:
    """Sum a group's maps by key. A group has one map per minute of an hour or per stored part."""
    return aggregate(
        collect_list(column),
        create_map().cast("map<timestamp, bigint>"),
        lambda acc, x: map_zip_with(acc, x, lambda _, a, b: coalesce(a + b, a, b)),
    )


class CallHealth(CallTable):
    """Call and error counts, mean latency and peak calls per minute, by task and UTC hour."""

    name = "call_health"
    sums = ("n_calls", "n_errors", "n_timed", "total_ms")
    rules = MergeRules(
        schema=(
            "task string, hour_start timestamp, n_calls bigint, n_errors bigint, n_timed bigint, "
            "total_ms bigint, per_minute map<timestamp, bigint>"
        ),
        keys=["task", "hour_start"],
        aggregates={**dict.fromkeys(sums, F.sum), "per_minute": _sum_maps_by_key},
    )

    def prepare(self, replies: DataFrame) -> DataFrame:
        return replies.select("reply_id", "task", "status", "replied_at", "latency_ms")

    def changes(self, calls: DataFrame) -> DataFrame:
        latency = col("latency_ms")
        metrics = calls.withColumns(
            {"n_timed": latency.isNotNull().cast("int"), "total_ms": latency}
        )
        minute_totals = metrics.groupBy(
            "task", floor_time("replied_at", MINUTE).alias("minute")
        ).agg(*(F.sum(name).alias(name) for name in self.sums))
        with_hour = minute_totals.withColumn("hour_start", floor_time("minute", HOUR))
        return with_hour.withColumn("per_minute", create_map("minute", "n_calls"))

    def read(self) -> DataFrame:
        return self.table.read().select(
            "task",
            "hour_start",
            "n_calls",
            "n_errors",
            try_divide("total_ms", "n_timed").alias("mean_latency_ms"),
            array_max(map_values("per_minute")).alias("peak_per_minute"),
        )


class PassageAnswers(StreamedTable):
    """Join passage and reply streams to mark each passage `pending`, `failed` or `answered`.

    Both sides of the join are stored: new passages join to existing replies, and new replies update
    existing passages. Each side is hash-partitioned by request into `buckets` partitions, and a
    batch reads only those of its own requests. `buckets` must not change for an output directory.
    """

    name = "passage_answers"
    outcome = {"called": F.max, "reply": F.max}
    rules = MergeRules(
        f"passage_id bigint, called boolean, {REPLY_FIELD}", ["passage_id"], outcome
    )
    reply_rules = MergeRules(
        f"{CALL_BUCKET_SCHEMA}, called boolean, {REPLY_FIELD}",
        CALL_BUCKET_KEY,
        outcome,
        ["bucket"],
    )
    passage_rules = MergeRules(
        schema=f"passage_id bigint, {CALL_BUCKET_SCHEMA}",
        keys=["passage_id", "bucket"],
        aggregates=dict.fromkeys(CALL_KEYS, F.max),
        partition_by=["bucket"],
    )

    def __init__(self, outputs: Outputs, buckets: int = 32):
        super().__init__(outputs)
        self.buckets = buckets
        self.passages = self.side_table("passages", self.passage_rules)
        self.replies = self.side_table("replies", self.reply_rules)

    def prepare(self, passages: DataFrame, replies: DataFrame) -> DataFrame:
        requests = with_request_key(passages).select(
            "passage_id", "relation", "request_key"
        )
        responses = replies.filter(col("task").isin(*RELATIONS)).select(
            *CALL_KEYS, lit(True).alias("called"), successful_reply().alias("reply")
        )
        combined = union_tables([requests.toDF("passage_id", *CALL_KEYS), responses])
        return combined.withColumn("bucket", pmod(F.hash("request"), self.buckets))

    @staticmethod
    def near(table: MergedTable, new_rows: DataFrame) -> DataFrame:
        """Read only the partitions of `table` whose buckets appear in `new_rows`."""
        bucket_ids = new_rows.agg(collect_set("bucket")).first()[0]
        return table.read_uncombined().filter(col("bucket").isin(bucket_ids))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        passages, replies = side_by_side(
            batch.sparkSession,
            lambda: self.passages.merge(
                batch.filter("passage_id IS NOT NULL"), batch_id
            ),
            lambda: self.replies.merge(batch.filter("called"), batch_id),
        )
        changes = [
            passages,
            attach(
                self.near(self.passages, replies), replies, CALL_BUCKET_KEY, "inner"
            ),
        ]
        if batch_id > 0:
            changes.append(
                attach(
                    passages,
                    self.near(self.replies, passages),
                    CALL_BUCKET_KEY,
                    "inner",
                )
            )
        self.table.merge(union_tables(changes), batch_id)

    def read(self) -> DataFrame:
        state = when(col("reply").isNotNull(), "answered").when(col("called"), "failed")
        return self.table.read().select(
            "passage_id", state.otherwise("pending").alias("state"), "reply.*"
        )
