"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from labelgraph.functions import column_named

JOINED_ROWS_PER_SLICE = 1_000_000
SLICES_PER_TASK = 16
MAX_SLICES = 4096
MAX_SALTED_KEYS = 10_000
BITS_PER_RANGE_CLASS = 2
SCREEN_WORDS = 1 << 19

JoinKeys = Sequence[str] | Mapping[str, str]


def _join_keys(names: Iterable[str]) -> list[str]:
    """Return SQL expressions for the hash of the columns, followed by the columns themselves."""
    columns = [f"`{name}`" for name in names]
    string_casts = ", ".join(f"string({column})" for column in columns)
    return [f"xxhash64({string_casts})", *columns]


def _to_key_mapping(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else dict(zip(on, on))


def attach(
    rows: DataFrame, table: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, adding its non-key columns.

    `on` lists the join keys, or maps each key in `rows` to its name in `table`. Spark broadcasts
    the table if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only if the join does not share its shuffles with an upstream or downstream
    aggregation. The hash in the join condition ensures that, and is a cheap leading sort key.
    """
    keys = _to_key_mapping(on)
    key_aliases = {name: f"_lookup_{name}" for name in keys.values()}
    conditions = (
        f"{a} = {b}" for a, b in zip(_join_keys(keys), _join_keys(key_aliases.values()))
    )
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def _join_bloom_filter(
    rows: DataFrame, table: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    def get_word_and_mask(names: Iterable[str]) -> tuple[Column, Column]:
        key_hash = _join_keys(names)[0]
        word_index = pmod(shiftright(expr(key_hash), 6), lit(SCREEN_WORDS))
        return word_index, expr(f"shiftleft(1L, int({key_hash} & 63))")

    keys = _to_key_mapping(on)
    word_index, bit_mask = get_word_and_mask(keys.values())
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_set_bits")
    )
    word_index, bit_mask = get_word_and_mask(keys)
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_set_bits")) != 0)
    return rows.join(broadcast(bloom_filter), is_set, how)


def apply_bloom_filter(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Keep the `rows` whose key is in `table`, plus some false positives, without shuffling them.

    Each key in the table sets one bit of a Bloom filter, which is bounded in size and so can be
    broadcast. Use this as a prefilter for an exact join in which most rows would not match.
    """
    return _join_bloom_filter(rows, table, on, "left_semi")


def among(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Exact left semi join. A Bloom filter drops most unmatched rows before the shuffle."""
    return attach(apply_bloom_filter(rows, table, on), table, on, "left_semi")


def not_among(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Exact left anti join of materialized `rows`. Bloom filter misses skip the shuffle."""
    false_positives = attach(
        apply_bloom_filter(rows, table, on), table, on, "left_anti"
    )
    return _join_bloom_filter(rows, table, on, "left_anti").union(false_positives)


def estimate_size_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate without running a job. For stored data, it is the file size."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the auto-broadcast join threshold."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def attach_salted(
    rows: DataFrame, keys: Sequence[str], lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `lookup_fn` to the `keys` of `rows` and join the results back, salting to avoid skew.

    The salt is a hash of each row's integer columns, or its string columns if there are none. Only
    one narrow row per key and salt is looked up, and the results are joined back on both. This
    balances the tasks without requiring a shuffle of the lookup table. `rows` is read twice.
    """
    integer_columns, string_columns = (
        [column_named(name) for name, dtype in rows.dtypes if dtype in dtypes]
        for dtypes in (("int", "bigint"), ("string",))
    )
    n_buckets = SLICES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = rows.withColumn(
        "_slice", pmod(xxhash64(*integer_columns or string_columns), lit(n_buckets))
    )
    lookup_keys = salted.select(*keys, "_slice").dropna().distinct()
    return attach(salted, lookup_fn(lookup_keys), [*keys, "_slice"]).drop("_slice")


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    key: str,
    spread_by: str,
    rows_per_slice: int = JOINED_ROWS_PER_SLICE,
) -> DataFrame:
    """Salted inner join for keys that may have many rows on both sides.

    AQE detects skew only in a join's input, but a key with modest input can still produce most of
    the output. Keys are therefore salted by output size: `rows` are hashed into salt buckets by
    `spread_by` and `partners` are replicated to each bucket. The hot key list is capped so that it
    can be broadcast; all other keys use a single bucket. If both sides are large, a Bloom filter
    prunes keys present on only one side before the shuffle.
    """
    tagged_keys = rows.select(key, lit(True).alias("ours")).union(
        partners.select(key, lit(False))
    )
    n_left = count_if("ours")
    n_right = count_if(~col("ours"))
    required_buckets = least(
        ceil(n_left / rows_per_slice * n_right), n_left, lit(MAX_SLICES)
    )
    bucket_counts = tagged_keys.groupBy(key).agg(required_buckets.alias("_slices"))
    hot_keys = broadcast(
        bucket_counts.filter("_slices > 1")
        .orderBy(desc("_slices"), key)
        .limit(MAX_SALTED_KEYS)
    )
    if not (is_broadcast(rows) or is_broadcast(partners)):
        common_keys = bucket_counts.filter("_slices > 0")
        rows = apply_bloom_filter(rows, common_keys, [key])
        partners = apply_bloom_filter(partners, common_keys, [key])
    n_buckets = coalesce("_slices", lit(1))
    salted = rows.join(hot_keys, key, "left").select(
        *rows.columns, pmod(xxhash64(spread_by), n_buckets).alias("_slice")
    )
    replicated = partners.join(hot_keys, key, "left").select(
        *partners.columns, explode(sequence(lit(0), n_buckets - 1)).alias("_slice")
    )
    return attach(salted, replicated, [key, "_slice"], "inner").drop("_slice")


def range_join(
    points: DataFrame, point_column: str, ranges: DataFrame, first: str, last: str
) -> DataFrame:
    """Join points to ranges on `first <= point_column <= last`. All three must be integer columns.

    Ranges are grouped into size classes. Each class has bins wide enough that a range overlaps at
    most two, and a point is compared only with the ranges in its own bin of each class.
    """
    length_bits = length(F.bin(col(last) - col(first)))
    bin_bits = (ceil(length_bits / BITS_PER_RANGE_CLASS) * BITS_PER_RANGE_CLASS).cast(
        "int"
    )
    classified_ranges = ranges.filter(col(first) <= col(last)).withColumn(
        "_bits", bin_bits
    )
    size_classes = lit(classified_ranges.agg(collect_set("_bits")).first()[0]).cast(
        "array<int>"
    )

    def get_bin(column: str) -> Column:
        return expr(f"struct(_bits, shiftright(bigint(`{column}`), _bits) AS number)")

    bins = explode(array_distinct(array(get_bin(first), get_bin(last))))
    binned_ranges = classified_ranges.withColumn("_bin", bins).drop("_bits")
    binned_points = points.withColumn("_bits", explode(size_classes)).withColumn(
        "_bin", get_bin(point_column)
    )
    candidates = salted_join(
        binned_points.drop("_bits"), binned_ranges, "_bin", spread_by=point_column
    )
    return candidates.filter(col(point_column).between(col(first), col(last))).drop(
        "_bin"
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_flag(flag_column: str, true: DataFrame, false: DataFrame) -> DataFrame:
    """Union two tables by column name, adding a boolean `flag_column` for each row's source."""
    return union_tables(
        [
            true.withColumn(flag_column, lit(True)),
            false.withColumn(flag_column, lit(False)),
        ]
    )


def flag_membership(
    rows: DataFrame, column: str, members: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true if the value of `column` is in the single-column table `members`."""
    lookup = members.toDF(column).distinct().withColumn(flag_column, lit(True))
    return attach(rows, lookup, [column]).withColumn(
        flag_column, col(flag_column).isNotNull()
    )
