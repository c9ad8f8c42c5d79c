"""Validate saved rows before they are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from labelgraph.functions.identifiers import is_curie
from labelgraph.functions.text import has_text
from labelgraph.operators.joins import flag_membership
from labelgraph.runtime import materialize
from labelgraph.schemas import ENTITY_TYPES, PAIR_KEY, TABLES, require_columns


def find_unknown_ids(df: DataFrame, equivalences: DataFrame) -> DataFrame:
    """Return the distinct drug and disease IDs that have no canonical ID."""
    ids = df.select(explode(array(*PAIR_KEY)).alias("curie")).distinct()
    return ids.join(
        equivalences.filter("canonical_id IS NOT NULL"), "curie", "left_anti"
    )


def check_linked_rows(df: DataFrame, equivalences: DataFrame) -> DataFrame:
    """Add a `reasons` array of the checks each row fails. It is empty for a valid row.

    An ID can be `missing`, a `failed` lookup marker, or `unknown` to the equivalences. Unknown IDs
    are materialized first, so if there are few, the join avoids shuffling the wide rows.
    """
    require_columns(df, TABLES["linked_rows"], "linked_rows")
    unknown_ids = materialize(find_unknown_ids(df, equivalences), "unknown")
    flagged, checks = df, []
    for entity in ENTITY_TYPES:
        flagged = flag_membership(
            flagged, f"{entity}_id", unknown_ids, f"_unknown_{entity}"
        )
        checks.append(
            when(~has_text(f"{entity}_id"), f"missing_{entity}")
            .when(~is_curie(f"{entity}_id"), f"failed_{entity}")
            .when(col(f"_unknown_{entity}"), f"unknown_{entity}")
        )
    reasons = array_compact(array(*checks, when(~has_text("text"), "missing_text")))
    return flagged.select(*df.columns, reasons.alias("reasons"))


def count_failure_reasons(validated: DataFrame) -> DataFrame:
    """Count the rows that fail each check, by source."""
    reasons = validated.select("source", explode("reasons").alias("reason"))
    return reasons.groupBy("source", "reason").agg(count("*").alias("n_rows"))
