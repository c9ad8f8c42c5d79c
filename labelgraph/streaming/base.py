"""Base class defining the lifecycle of streaming tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from labelgraph.runtime import temporary_scratch
from labelgraph.sources.folders import Outputs
from labelgraph.sources.incremental import MergedTable, MergeRules


class StreamedTable(ABC):
    """A table in an output directory, together with the checkpoint of its streaming query.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. Writes are keyed
    by that ID and are idempotent, so a restart neither loses nor duplicates rows.
    """

    name: str
    rules: MergeRules

    def __init__(self, outputs: Outputs):
        self.outputs = outputs
        self.table = MergedTable(outputs.spark, outputs.path(self.name), self.rules)

    def side_table(self, suffix: str, rules: MergeRules) -> MergedTable:
        """Return an auxiliary table for state that must persist across batches."""
        return MergedTable(
            self.outputs.spark, self.outputs.path(f"{self.name}_{suffix}"), rules
        )

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply row-level transformations on the stream so that only required data is read."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `1 minute`, or else `availableNow`."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_scratch(batch.sparkSession):
                self.apply(batch, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", self.outputs.path(f"{self.name}_progress")
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        self.start(*streams).awaitTermination()
        return self.read()
