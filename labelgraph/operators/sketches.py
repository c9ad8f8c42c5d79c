"""Estimates from fixed-size sketches, for lists too large to count or compare exactly.

Each task aggregates its rows into a few sketches, so identifiers are never shuffled. The estimates
depend only on the sets of identifiers, not on row order, duplicates or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from labelgraph.functions.time import utc_month
from labelgraph.schemas import PAIR_KEY

# 2^14 entries give a standard error of about 0.8%.
LOG_SKETCH_SIZE = 14

# Each group's per-task sketches are pre-aggregated into this many buckets before the final merge.
MERGE_BUCKETS = 256

SKETCH_COLUMNS = {"drug": ["drug_id"], "disease": ["disease_id"], "pair": PAIR_KEY}


def _build_sketches(
    edges: DataFrame,
    keys: list[str],
    sketch_agg: Callable[[Column, int], Column],
    union_agg: Callable[[str], Column],
) -> DataFrame:
    """Aggregate each group into `drug`, `disease` and `pair` sketches and an `n_rows` count."""
    partials = edges.groupBy(*keys, spark_partition_id() % MERGE_BUCKETS).agg(
        count("*").alias("n_rows"),
        *(
            sketch_agg(xxhash64(*id_cols), LOG_SKETCH_SIZE).alias(level)
            for level, id_cols in SKETCH_COLUMNS.items()
        ),
    )
    merged = (union_agg(level).alias(level) for level in SKETCH_COLUMNS)
    return partials.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), *merged)


def _estimate_distinct_count(sketch_col: str) -> Column:
    # Union the sketch with itself, since an unmerged sketch's estimate depends on insertion order.
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def estimate_monthly_growth(edges: DataFrame) -> DataFrame:
    """Estimate distinct drugs, diseases, pairs and cumulative pairs per relation and UTC month."""
    keys = ["relation", "linked_month"]
    with_month = edges.select(
        "relation", utc_month("linked_at").alias("linked_month"), *PAIR_KEY
    )
    cumulative = hll_union_agg("pair").over(
        Window.partitionBy("relation").orderBy("linked_month")
    )
    monthly_sketches = _build_sketches(with_month, keys, hll_sketch_agg, hll_union_agg)
    return monthly_sketches.withColumn("to_date", cumulative).select(
        *keys,
        "n_rows",
        *(
            _estimate_distinct_count(level).alias(f"n_{level}s")
            for level in SKETCH_COLUMNS
        ),
        _estimate_distinct_count("to_date").alias("n_pairs_to_date"),
    )


def estimate_overlap(edges: DataFrame) -> DataFrame:
    """Estimate the pairwise Jaccard similarity of lists, by drug, by disease and by pair.

    The union sketch is a uniform sample of the union, and the estimate is the fraction of that
    sample present in both lists. Identical lists therefore score exactly 1.
    """
    union_agg = partial(theta_union_agg, lgNomEntries=LOG_SKETCH_SIZE)
    sketches = _build_sketches(edges, ["list_name"], theta_sketch_agg, union_agg)
    unpivoted = sketches.unpivot("list_name", list(SKETCH_COLUMNS), "level", "sketch")
    left = unpivoted.toDF("left_list", "level", "left")
    right = unpivoted.toDF("right_list", "level", "right")
    union = theta_union("left", "right", LOG_SKETCH_SIZE)
    intersection = theta_intersection(union, theta_intersection("left", "right"))
    jaccard = theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
    pairs = left.join(right, "level").filter("left_list < right_list")
    return pairs.select("level", "left_list", "right_list", jaccard.alias("jaccard"))
