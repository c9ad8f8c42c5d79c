"""Queries over the log of calls to the language model and the name services."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    max_by,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from labelgraph.functions.text import strip_ascii
from labelgraph.operators.joins import attach

CALL_KEYS = ["task", "request"]


def succeeded() -> Column:
    """Return a predicate that is true for successful calls."""
    return col("status") == "ok"


def successful_reply() -> Column:
    """Return a `reply_id, response` struct on success, else null. Its max is the latest reply."""
    return when(succeeded(), struct("reply_id", "response"))


def get_latest_answers(log: DataFrame, *tasks: str) -> DataFrame:
    """Return the latest successful reply per request, optionally filtered to `tasks`."""
    successful = log.filter(
        succeeded() & col("task").isin(*tasks) if tasks else succeeded()
    )
    return successful.groupBy(*CALL_KEYS).agg(
        F.max("reply_id").alias("reply_id"),
        max_by("response", "reply_id").alias("response"),
    )


def get_unanswered_requests(
    requests: DataFrame, log: DataFrame, *tasks: str
) -> DataFrame:
    """Return one row per `task` and `request` that has no successful call in the log."""
    answered_keys = get_latest_answers(log, *tasks).select(*CALL_KEYS)
    return requests.dropDuplicates(CALL_KEYS).join(
        answered_keys, CALL_KEYS, "left_anti"
    )


def replies_hash() -> Column:
    """Return an order-independent checksum aggregate for detecting changes to a group's replies."""
    return F.sum(xxhash64(*CALL_KEYS, "reply_id", "response").cast("decimal(28, 0)"))


def hash_replies_by_task(log: DataFrame, *tasks: str) -> dict[str, Decimal]:
    """Compute `replies_hash` for each of the given tasks."""
    return dict(
        log.filter(col("task").isin(*tasks))
        .groupBy("task")
        .agg(replies_hash())
        .collect()
    )


def attach_responses(
    df: DataFrame, results: DataFrame, key: str = "request_key"
) -> DataFrame:
    """Join offline batch results to `df` by key, so that row order does not matter.

    A row whose request has only errors, or no result at all, gets status `error`.
    """
    attempts = results.groupBy("request", "reply_id").agg(
        F.max(successful_reply()).alias("reply")
    )
    outcomes = attempts.groupBy("request").agg(
        F.max("reply").alias("reply"), count("*").alias("n_attempts")
    )
    return attach(df, outcomes, {key: "request"}).select(
        *df.columns,
        when(col("reply").isNull(), "error").otherwise("ok").alias("status"),
        "reply.*",
        coalesce("n_attempts", lit(0)).alias("n_attempts"),
    )


def find_inconsistent_answers(log: DataFrame) -> DataFrame:
    """Find requests with conflicting responses, ignoring case and surrounding whitespace."""
    replies = log.filter(succeeded() & col("response").isNotNull())
    distinct_replies = replies.select(*CALL_KEYS, "reply_id", "response").distinct()
    reply = struct("reply_id", "response")
    variants = distinct_replies.groupBy(*CALL_KEYS, lower(strip_ascii("response"))).agg(
        count("*").alias("n_replies"),
        F.min(reply).alias("first"),
        F.max(reply).alias("last"),
    )
    request_stats = variants.groupBy(*CALL_KEYS).agg(
        F.sum("n_replies").alias("n_replies"),
        count("*").alias("n_variants"),
        F.min("first")["response"].alias("first_response"),
        F.max("last")["response"].alias("last_response"),
    )
    return request_stats.filter("n_variants > 1")


def latency_quantiles(log: DataFrame, relative_error: float = 0.0005) -> DataFrame:
    """Compute approximate median and tail latency per task and status using quantile sketches."""
    timed_calls = log.filter(col("latency_ms").isNotNull())
    calls = timed_calls.select("reply_id", "task", "status", "latency_ms").distinct()
    levels = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    quantiles = percentile_approx(
        "latency_ms", list(levels.values()), int(1 / relative_error)
    )
    return calls.groupBy("task", "status").agg(
        count("*").alias("n_calls"),
        F.max("latency_ms").alias("max_ms"),
        *(quantiles[index].alias(name) for index, name in enumerate(levels)),
    )
