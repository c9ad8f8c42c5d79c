"""A persisted pair table, built by an initial load and maintained with incremental upserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, when

from labelgraph.functions.time import utc_month
from labelgraph.runtime import materialize_measured
from labelgraph.schemas import LONG, RELATION_PAIR_KEY, struct
from labelgraph.sources.bucketed import BucketedTable
from labelgraph.sources.incremental import (
    MergedTable,
    MergeRules,
    append_batch,
    get_latest_batch,
)
from labelgraph.sources.stored import finished_versions, is_finished, mark_finished

INITIAL_LOAD = "first-load"
MERGED_MARKER = "_MERGED"

MERGE_RULES = MergeRules(
    schema=(
        "relation string, drug_id string, disease_id string, latest struct<"
        "linked_at: timestamp, row_id: bigint, drug_label: string, disease_label: string>, "
        "first_seen timestamp, n_rows bigint, loaded boolean, merged boolean"
    ),
    keys=RELATION_PAIR_KEY,
    aggregates={
        "latest": F.max,
        "first_seen": F.min,
        "n_rows": F.sum,
        "loaded": F.max,
        "merged": F.max,
    },
)


def _to_change_records(edges: DataFrame, batch: Column) -> DataFrame:
    return edges.select(
        batch.alias("batch"),
        *RELATION_PAIR_KEY,
        F.struct("linked_at", "row_id", "drug_label", "disease_label").alias("latest"),
        col("linked_at").alias("first_seen"),
        lit(1).alias("n_rows"),
        (batch == INITIAL_LOAD).alias("loaded"),
        (batch != INITIAL_LOAD).alias("merged"),
    )


class PairTable:
    """Table with one row per relation and pair. Handles out-of-order, late and redelivered rows.

    Rows with a new `row_id` are staged as an arrival batch before being merged, so the next merge
    completes an interrupted one without double counting. Ingested ids are stored in a bucketed
    table, so a merge shuffles only the incoming rows and skips ids outside their range.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = MergedTable(spark, path, MERGE_RULES)
        self.arrivals = f"{path}_arrivals"
        self.row_ids = BucketedTable(
            spark, f"{path}_row_ids", struct(row_id=LONG), ["row_id"]
        )

    def merge(self, edges: DataFrame, batch: str | Column = INITIAL_LOAD) -> None:
        """Upsert linked rows as the named batch, which defaults to the initial load."""
        self._merge_last_arrival()
        if get_latest_batch(self.spark, self.arrivals):
            new_edges = self.unseen(edges.drop("text"))
            edges, n_new = materialize_measured(new_edges, "new-rows", count("*"))
            if n_new == 0:
                return
        append_batch(_to_change_records(edges, lit(batch)), self.arrivals)
        self._merge_last_arrival()

    def unseen(self, edges: DataFrame) -> DataFrame:
        """Return rows whose `row_id` is not yet ingested. Requires at least one arrival batch."""
        in_range = col("row_id").between(
            *edges.agg(F.min("row_id"), F.max("row_id")).first()
        )
        existing_ids = self.row_ids.read(*self.row_ids.names()).filter(in_range)
        return edges.join(existing_ids, "row_id", "left_anti")

    def merge_monthly(self, edges: DataFrame, initial_load_end: datetime) -> None:
        """Upsert rows before `initial_load_end` as the initial load, and the rest by UTC month."""
        is_initial_load = col("linked_at") < initial_load_end
        self.merge(
            edges, when(is_initial_load, INITIAL_LOAD).otherwise(utc_month("linked_at"))
        )

    def _index_arrivals(self) -> None:
        indexed = set(self.row_ids.names())
        for staged_batch in finished_versions(self.spark, f"{self.arrivals}/parts"):
            if (name := f"arrival-{staged_batch.number}") not in indexed:
                staged_rows = self.spark.read.parquet(staged_batch.folder)
                self.row_ids.write(staged_rows.select("latest.row_id"), name)

    def _merge_last_arrival(self) -> None:
        self._index_arrivals()
        staged_batch = get_latest_batch(self.spark, self.arrivals)
        if staged_batch is None or is_finished(self.spark, staged_batch, MERGED_MARKER):
            return
        aggregated = MERGE_RULES.combine(
            self.spark.read.parquet(staged_batch.folder), "batch"
        )
        changes, batch_names = materialize_measured(
            aggregated, "batches", collect_set("batch"), "batch"
        )
        for name in sorted(batch_names, key=lambda name: (name != INITIAL_LOAD, name)):
            batch_changes = changes.filter(col("batch") == name).drop("batch")
            self.table.merge_combined(batch_changes, f"{name}.{staged_batch.number}")
        mark_finished(self.spark, staged_batch.folder, MERGED_MARKER)

    def read(self) -> DataFrame:
        """Return each pair with its latest labels and its merge `action` since the initial load."""
        action = when(~col("merged"), "unchanged").when(~col("loaded"), "inserted")
        return self.table.read().select(
            *RELATION_PAIR_KEY,
            "latest.drug_label",
            "latest.disease_label",
            "first_seen",
            col("latest.linked_at").alias("last_seen"),
            "n_rows",
            action.otherwise("updated").alias("action"),
        )
