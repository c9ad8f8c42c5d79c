"""Merged and downfilled drug-disease pair lists, updated from a stream of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from labelgraph.functions.identifiers import is_linked, regulator_flags, regulator_rank
from labelgraph.operators.downfill import propagate_to_descendants
from labelgraph.operators.joins import attach
from labelgraph.operators.merging import filter_linked_edges
from labelgraph.runtime import materialize, side_by_side
from labelgraph.schemas import RELATION_PAIR_KEY
from labelgraph.sources.folders import Outputs
from labelgraph.sources.incremental import MergeRules, append_batch
from labelgraph.streaming.base import StreamedTable

PAIR_KEY_SCHEMA = "relation string, drug_id string, disease_id string"


class MergedList(StreamedTable):
    """One row per relation and pair, with regulator flags. Unlinked rows go to `failed_rows`."""

    name = "merged_list"
    rules = MergeRules(
        schema=(
            f"{PAIR_KEY_SCHEMA}, "
            "first struct<rank: int, row_id: bigint, drug_label: string, disease_label: string>, "
            "fda boolean, ema boolean, pmda boolean, n_rows bigint, last_seen timestamp"
        ),
        keys=RELATION_PAIR_KEY,
        aggregates={
            "first": F.min,
            "fda": F.max,
            "ema": F.max,
            "pmda": F.max,
            "n_rows": F.sum,
            "last_seen": F.max,
        },
    )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("text", when(is_linked(), None).otherwise(col("text")))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        ranked_row = struct(
            regulator_rank().alias("rank"), "row_id", "drug_label", "disease_label"
        )
        changes = filter_linked_edges(batch).withColumns(
            {
                "first": ranked_row,
                **regulator_flags(),
                "n_rows": lit(1),
                "last_seen": col("linked_at"),
            }
        )
        failed_rows = batch.filter(~is_linked().eqNullSafe(True))
        side_by_side(
            batch.sparkSession,
            lambda: self.table.merge(changes, batch_id),
            lambda: append_batch(
                failed_rows, self.outputs.path("failed_rows"), batch_id
            ),
        )

    def read(self) -> DataFrame:
        first_row_fields = ("first.row_id", "first.drug_label", "first.disease_label")
        return self.table.read().select(
            *RELATION_PAIR_KEY,
            *first_row_fields,
            "fda",
            "ema",
            "pmda",
            "n_rows",
            "last_seen",
        )


class DownfilledList(StreamedTable):
    """All asserted pairs, plus those inferred for each disease's descendants in `heirs`.

    Each batch propagates only its own pairs. An asserted pair overrides an inferred one regardless
    of arrival order.
    """

    name = "downfilled_list"
    rules = MergeRules(
        schema=f"{PAIR_KEY_SCHEMA}, inferred boolean, first_seen timestamp",
        keys=RELATION_PAIR_KEY,
        aggregates={"inferred": F.min, "first_seen": F.min},
    )

    def __init__(self, outputs: Outputs, heirs: DataFrame):
        super().__init__(outputs)
        self.heirs = heirs

    def prepare(self, rows: DataFrame) -> DataFrame:
        return filter_linked_edges(rows).select(*RELATION_PAIR_KEY, "linked_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        pairs = batch.groupBy(*RELATION_PAIR_KEY).agg(
            F.min("linked_at").alias("first_seen")
        )
        pairs = materialize(pairs, "pairs")
        diseases = pairs.select("disease_id").distinct()
        descendants = materialize(
            attach(self.heirs, diseases, ["disease_id"], "left_semi"), "heirs"
        )
        inferred = propagate_to_descendants(pairs, descendants).withColumn(
            "inferred", lit(True)
        )
        self.table.merge(
            pairs.withColumn("inferred", lit(False)).unionByName(inferred), batch_id
        )
