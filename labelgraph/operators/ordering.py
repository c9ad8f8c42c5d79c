"""Select and number rows in an explicit order without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from labelgraph.functions import ColumnOrName
from labelgraph.runtime import materialize


def first_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], **aggs: Column
) -> DataFrame:
    """Return the first row per key by ascending `order_by`, with optional group aggregates `aggs`.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first = min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    grouped = df.groupBy(*keys).agg(
        first, *(expr.alias(name) for name, expr in aggs.items())
    )
    return grouped.select(*keys, "_first.*", *aggs)


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows per key by ascending `order_by`, with a 1-based `rank`.

    Spark also applies the limit before the shuffle, for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    group_cols: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers within each group. `order_by` must define a total order.

    Each task numbers one range partition, and only the partition sizes are combined to compute
    offsets. The partitions are materialized first because their boundaries come from sampling.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "ranges",
    )
    keys = [*group_cols, "_range"]
    sizes = partitioned.groupBy(*keys).agg(
        count("*").alias("size"), F.min("_place").alias("first")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("size")
    offsets = sizes.select(
        struct(*keys).alias("_group"),
        (rows_before - col("first") + start).alias("_shift"),
    )
    joined = partitioned.join(offsets, struct(*keys) == col("_group"))
    return joined.select(*df.columns, (col("_place") + col("_shift")).alias(output_col))


def totals_before(
    df: DataFrame, order_by: Sequence[ColumnOrName], **amounts: Column
) -> DataFrame:
    """Add a running total for each of `amounts`, excluding the current row.

    `order_by` must define a total order. As in `number_rows`, each task sums one materialized
    range partition, and only the partition totals are combined.
    """
    ranges = df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    partitioned = materialize(ranges, "ranges")

    def sum_preceding(amount: Column, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount).over(frame), lit(0))

    global_window = Window.partitionBy(lit(0)).orderBy("_range")
    offsets = partitioned.groupBy("_range").agg(
        *(
            sum_preceding(F.sum(amount), global_window).alias(f"_{name}")
            for name, amount in amounts.items()
        )
    )
    local_window = Window.partitionBy("_range").orderBy(*order_by)
    local_sums = partitioned.withColumns(
        {name: sum_preceding(value, local_window) for name, value in amounts.items()}
    )
    totals = ((col(name) + col(f"_{name}")).alias(name) for name in amounts)
    return local_sums.join(offsets, "_range").select(*df.columns, *totals)
