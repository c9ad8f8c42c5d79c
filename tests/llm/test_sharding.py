"""Tests for sharding with histogram sort."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from labelgraph.llm import queries, sharding
from labelgraph.llm.histogram import KeyHistogram
from tests.llm.support import documents, random_text, read, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    to_row_multiset,
    column,
    collect_as_dicts,
    make_df,
)

pytestmark = pytest.mark.side_by_side


def size_of(row):
    return len((row["text"] or "").encode()) + 8


def group_by_shard(rows):
    """Group rows by shard in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def test_document_shards_are_balanced_and_complete(spark, large_dir):
    docs = read(large_dir, "documents").to_pylist()
    texts_by_id = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    rows = collect_as_dicts(queries.document_shards(spark, large_dir))
    assert_rows_equal(
        [(row["doc_id"], row["size"], row["text_crc32"]) for row in rows],
        [
            (doc_id, len(text) + 8, zlib.crc32(text))
            for doc_id, text in texts_by_id.items()
        ],
    )
    shard_sizes = {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in group_by_shard(rows).items()
    }
    mean_shard_size = sum(shard_sizes.values()) / 24
    max_row_size = max(row["size"] for row in rows)
    assert list(shard_sizes) == list(range(24))
    assert all(
        abs(size - mean_shard_size) <= max_row_size for size in shard_sizes.values()
    )


def test_skewed_keys_are_sorted_and_split_within_tolerance(spark):
    keys = [None, -(2**63) + 1, 2**63 - 1, *(2**n for n in range(62)), *range(-3000, 0)]
    df = make_df(spark, "k long", *keys)
    sharded_df = sharding.histogram_sort(
        df, [col("k")], lit(10), 7, 0.01, range_bytes=900
    )
    shards = group_by_shard(collect_as_dicts(sharded_df)).values()
    assert [row["k"] for shard in shards for row in shard] == [None, *sorted(keys[1:])]
    assert all(len(shard) == pytest.approx(len(keys) / 7, rel=0.02) for shard in shards)


def test_zero_tolerance_splits_at_nearest_prefix_sums(spark):
    sizes = [1 + n * n % 97 for n in range(2000)]
    df = make_df(
        spark, "k long, weight long", *((n**3, size) for n, size in enumerate(sizes))
    )
    sharded_df = sharding.histogram_sort(df, [col("k")], col("weight"), 7, tolerance=0)
    shards = group_by_shard(collect_as_dicts(sharded_df)).values()
    prefix_sums = list(accumulate(sizes))
    boundaries = accumulate(sum(row["weight"] for row in shard) for shard in shards)
    assert list(boundaries) == [
        min(prefix_sums, key=lambda s: abs(s - n * prefix_sums[-1] / 7))
        for n in range(1, 8)
    ]


def test_duplicate_texts_and_rows_are_balanced_across_shards(spark):
    rows = [(n, random_text(n, 5)) for n in range(600)]
    rows += [(n, "the same text again") for n in range(600, 1200)] + [
        (None, "one whole row")
    ] * 600
    shards = group_by_shard(
        collect_as_dicts(sharding.shard_documents(documents(spark, *rows), 12))
    ).values()
    shard_sizes = [sum(map(size_of, shard)) for shard in shards]
    assert len(shard_sizes) == 12 and max(shard_sizes) - min(shard_sizes) <= 2 * 32


def test_hot_key_is_split_across_sort_tasks(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS k")
    histogram = KeyHistogram(df, [col("k")], lit(1), range_bytes=100)
    histogram.refine()
    ranked_rows = histogram.exchange().orderBy("rank").collect()
    assert [row.rank for row in ranked_rows] == list(range(3000))
    assert [row.row.k for row in ranked_rows] == sorted(column(df, "k"))
    assert max(Counter(row.range for row in ranked_rows).values()) <= 100


def test_sharding_uses_single_shuffle_and_no_python_udfs(spark):
    docs_df = documents(spark, *((n, random_text(n, 9)) for n in range(300)))
    sharded_df = sharding.shard_documents(docs_df, 5, range_bytes=500)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert to_row_multiset(sharded_df) == to_row_multiset(
        sharding.shard_documents(docs_df.repartition(7), 5, range_bytes=500)
    )


def test_edge_case_rows_are_sharded_and_preserved_on_write(spark, out):
    rows = [
        (1, None),
        (None, None),
        (2, ""),
        (3, "é" * 2_000_000),
        (4, "a"),
        (4, "a"),
        (4, "b"),
    ]
    docs_df = with_conflicting_columns(documents(spark, *rows))
    sharded_df = sharding.shard_documents(docs_df.withColumn("slot", lit("old")), 24)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert set(group_by_shard(collect_as_dicts(sharded_df))) <= set(range(24))
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs_df)
    assert_rows_equal(sharding.write_shards(sharded_df, out), sharded_df)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert (
        sharding.shard_documents(
            with_conflicting_columns(documents(spark)), 3
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least one shard"):
        sharding.shard_documents(documents(spark), 0)
