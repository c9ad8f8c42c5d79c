"""Streaming extraction of drug labels from incoming archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from labelgraph.operators.sections import mine_labels
from labelgraph.sources.files import readable, rejected
from labelgraph.sources.incremental import MergeRules, append_batch
from labelgraph.streaming.base import StreamedTable

CONTENT_COLUMNS = ("drug_name", "indications", "contraindications")


class LatestLabels(StreamedTable):
    """The latest readable archive per file name. Unreadable archives go to `rejected_labels`."""

    name = "labels"
    rules = MergeRules(
        schema=(
            "file_name string, latest struct<received_at: timestamp, archive_id: bigint, "
            "drug_name: string, indications: string, contraindications: string>, "
            "n_deliveries bigint"
        ),
        keys=["file_name"],
        aggregates={"latest": F.max, "n_deliveries": F.sum},
    )

    def prepare(self, archives: DataFrame) -> DataFrame:
        return mine_labels(archives).drop("ingredients", "usage")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest = struct("received_at", "archive_id", *CONTENT_COLUMNS).alias("latest")
        labels = batch.persist()
        try:
            append_batch(
                rejected(labels), self.outputs.path("rejected_labels"), batch_id
            )
            changes = readable(labels).select(
                "file_name", latest, lit(1).alias("n_deliveries")
            )
            self.table.merge(changes, batch_id)
        finally:
            labels.unpersist()

    def read(self) -> DataFrame:
        labels = self.table.read().select("*", "latest.*")
        return labels.select(
            "file_name", "archive_id", "received_at", *CONTENT_COLUMNS, "n_deliveries"
        )
