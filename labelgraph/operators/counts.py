"""Summary counts for lists and pipeline step outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from labelgraph.schemas import PAIR_KEY


def count_outcomes(
    df: DataFrame,
    group_by: Sequence[str],
    outcomes: Sequence[str],
    column: str = "outcome",
    total: str = "n_rows",
    **extra_aggregates: Column,
) -> DataFrame:
    """Count the rows in each group, with an `n_<outcome>` column for each outcome."""
    return df.groupBy(*group_by).agg(
        count("*").alias(total),
        *(
            count_if(col(column) == outcome).alias(f"n_{outcome}")
            for outcome in outcomes
        ),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def edge_stats(edges: DataFrame, group_by: str = "list_name") -> DataFrame:
    """Return each list's row count and exact distinct counts of drugs, diseases and pairs."""
    pair_counts = edges.groupBy(group_by, *PAIR_KEY).count()
    return pair_counts.groupBy(group_by).agg(
        F.sum("count").alias("n_rows"),
        count_distinct("drug_id").alias("n_drugs"),
        count_distinct("disease_id").alias("n_diseases"),
        count("*").alias("n_pairs"),
    )


def find_frequent_values(
    df: DataFrame, column: str, one_in_n: int = 10_000
) -> DataFrame:
    """Return values that occur in at least `1 / one_in_n` of non-null rows, with exact counts."""
    counts = df.dropna(subset=column).groupBy(column).agg(count("*").alias("n_rows"))
    total = df.select(count(column)).scalar()
    return counts.filter(col("n_rows") * one_in_n >= total)
