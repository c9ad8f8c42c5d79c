"""Streaming jobs that incrementally update a stored table.

Each job processes the files that have arrived since the last run with the same `output_dir`, then
stops. To run continuously, call `start` on the table's class with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelgraph.operators.downfill import inheritance
from labelgraph.sources.folders import Inputs, Outputs
from labelgraph.streaming.labels import LatestLabels
from labelgraph.streaming.pairs import DownfilledList, MergedList
from labelgraph.streaming.replies import AnswerCache, CallHealth, PassageAnswers


def stream_label_mining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse label archives as they arrive and keep the latest readable version of each file."""
    archives = Inputs(spark, data_dir).stream("label_archives")
    return LatestLabels(Outputs(spark, output_dir)).catch_up(archives)


def stream_merged_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the merged pair list and its regulator flags from the stream of linked rows."""
    rows = Inputs(spark, data_dir).stream("linked_rows")
    return MergedList(Outputs(spark, output_dir)).catch_up(rows)


def stream_downfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate new pairs to disease subclasses without rebuilding the downfilled lists."""
    inputs = Inputs(spark, data_dir)
    table = DownfilledList(
        Outputs(spark, output_dir), inheritance(inputs["ontology_edges"])
    )
    return table.catch_up(inputs.stream("linked_rows"))


def stream_answer_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cache the latest successful answer per request, handling retries and duplicate deliveries."""
    replies = Inputs(spark, data_dir).stream("replies")
    return AnswerCache(Outputs(spark, output_dir)).catch_up(replies)


def stream_passage_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join passages to model replies regardless of arrival order, and flag pending passages."""
    inputs = Inputs(spark, data_dir)
    table = PassageAnswers(Outputs(spark, output_dir))
    return table.catch_up(inputs.stream("passages"), inputs.stream("replies"))


def stream_call_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track hourly call volume, failures, latency and peak rate of the model and the services."""
    replies = Inputs(spark, data_dir).stream("replies")
    return CallHealth(Outputs(spark, output_dir)).catch_up(replies)
