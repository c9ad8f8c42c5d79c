"""Tests that compare samples, slices and sketch estimates with exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc

from labelgraph.operators import sampling, sketches
from labelgraph.operators.ordering import number_rows
from labelgraph.queries import reports, reports_sql
from labelgraph.queries.extraction_sql import DISEASE_LISTS
from labelgraph.sources.delimited import read_export
from tests.support import (
    assert_rows_equal,
    to_row_multiset,
    column,
    collect_as_dicts,
    read_rows,
    run_sql,
    settings,
)

pytestmark = pytest.mark.side_by_side


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_monthly_growth_is_within_five_percent(spark, data):
    estimated_rows = sorted(to_row_multiset(reports.approx_edge_stats(spark, data)))
    exact_rows = sorted(
        to_row_multiset(run_sql(data, reports_sql.EXACT_MONTHLY_GROWTH))
    )
    for estimate, exact in zip(estimated_rows, exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    edges_df = spark.range(50_000, numPartitions=1).selectExpr(
        "'indication' AS relation",
        "string(id) AS drug_id",
        "string(id % 9) AS disease_id",
        "timestamp_seconds(0) AS linked_at",
    )
    result_df = sketches.estimate_monthly_growth(
        edges_df.union(edges_df).repartition(5)
    )
    assert_rows_equal(
        result_df,
        sketches.estimate_monthly_growth(edges_df).withColumn(
            "n_rows", col("n_rows") * 2
        ),
    )


def test_overlap_estimates_are_within_five_percentage_points(spark, data):
    estimates = {
        row[:3]: row[3]
        for row in to_row_multiset(reports.approx_graph_overlap(spark, data))
    }
    exact = {
        row[:3]: row[3]
        for row in to_row_multiset(run_sql(data, reports_sql.EXACT_GRAPH_OVERLAP))
    }
    assert estimates == pytest.approx(exact, abs=0.05)


def test_identical_lists_exceeding_sketch_capacity_overlap_fully(spark):
    def make_edges(list_name, start, num_partitions):
        ids_df = spark.range(start, start + 300_000, numPartitions=num_partitions)
        return ids_df.selectExpr(
            f"'{list_name}' AS list_name",
            "string(id) AS drug_id",
            "'D:1' AS disease_id",
        )

    edges_df = (
        make_edges("a", 0, 1)
        .union(make_edges("b", 0, 7))
        .union(make_edges("c", 150_000, 3))
    )
    overlaps = {
        row[1:3]: row[3]
        for row in to_row_multiset(
            sketches.estimate_overlap(edges_df).filter("level = 'pair'")
        )
    }
    assert overlaps["a", "b"] == 1
    assert overlaps["a", "c"] == pytest.approx(1 / 3, abs=0.02)


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, data):
    latencies_by_group = defaultdict(list)
    for call in {row["reply_id"]: row for row in read_rows(data, "replies")}.values():
        if call["latency_ms"] is not None:
            latencies_by_group[call["task"], call["status"]].append(call["latency_ms"])
    rows = collect_as_dicts(reports.latency_quantiles(spark, data))
    assert len(rows) == len(latencies_by_group)
    for row in rows:
        latencies = latencies_by_group[row["task"], row["status"]]
        assert (row["n_calls"], row["max_ms"]) == (len(latencies), max(latencies))
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}_ms"]
            assert value in latencies
            assert (
                100 * sum(ms <= value for ms in latencies) / len(latencies)
                >= percentile - 0.5
            )
            assert (
                100 * sum(ms < value for ms in latencies) / len(latencies)
                <= percentile + 0.5
            )


def test_review_sample_draws_from_both_halves_of_population(spark, sample_dir, out):
    sample_df = reports.review_sample(spark, sample_dir, out)
    population = to_row_multiset(
        run_sql(
            sample_dir,
            f"SELECT * EXCLUDE (mined_at) FROM {DISEASE_LISTS} WHERE text <> ''",
        )
    )
    assert (
        len(to_row_multiset(sample_df)) == 100
        and to_row_multiset(sample_df) <= population
    )
    median_id = sorted(row[0] for row in population)[len(population) // 2]
    assert (
        30
        <= sum(passage_id < median_id for passage_id in column(sample_df, "passage_id"))
        <= 70
    )
    assert read_export(spark, f"{out}/sample_csv", sample_df.schema, ",").count() == 100


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(0, 9000, 3)
    sample_df = sampling.sample_exact(df, "id")
    assert_rows_equal(
        sampling.sample_exact(df.repartition(5).sortWithinPartitions(desc("id")), "id"),
        sample_df,
    )
    assert (
        len(
            to_row_multiset(sample_df)
            & to_row_multiset(sampling.sample_exact(df, "id", seed=1))
        )
        < 20
    )


def test_sample_larger_than_population_requires_replacement(spark):
    df = spark.range(0, 40, 10)
    with pytest.raises(ValueError, match="cannot draw 5 different rows from 4"):
        sampling.sample_exact(df, "id", 5)
    id_counts = Counter(
        column(sampling.sample_exact(df, "id", 2000, replace=True), "id")
    )
    assert id_counts.total() == 2000
    assert dict(id_counts) == pytest.approx(dict.fromkeys([0, 10, 20, 30], 500), abs=80)


def test_adjacent_slices_cover_each_row_exactly_once(spark):
    df = spark.range(0, 700, 7).repartition(3)
    slices = [
        to_row_multiset(sampling.slice_rows(df, "id", 40, offset))
        for offset in range(0, 160, 40)
    ]
    assert [rows.total() for rows in slices] == [40, 40, 20, 0]
    assert sum(slices, Counter()) == to_row_multiset([(7 * n, n) for n in range(100)])


def test_number_rows_matches_row_number_across_range_partitions(spark):
    df = spark.range(3000).selectExpr("id", "nullif(least(id % 5, 2), 0) AS kind")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(df, [desc("id")], "n", ["kind"], start=1)
    assert_rows_equal(
        numbered_df,
        df.selectExpr("*", "row_number() OVER (PARTITION BY kind ORDER BY id DESC)"),
    )
