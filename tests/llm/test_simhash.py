"""Tests for SimHash fingerprints and near-duplicate search using pivot distance tables."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from labelgraph.llm import pivots, queries, simhash
from labelgraph.llm.pivots import PivotSearchConfig
from tests.llm.support import (
    documents,
    random_text,
    read,
    split_lowercase_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, column

pytestmark = pytest.mark.side_by_side


def plain_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius=3):
    """Return the lowest row index in each row's connected component by comparing all pairs."""
    fingerprints, roots = np.array(fingerprints, np.uint64), {}
    for root in range(len(fingerprints)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                distances = np.bitwise_count(fingerprints ^ fingerprints[node])
                stack += np.flatnonzero(distances <= radius).tolist()
    return [roots[node] for node in range(len(fingerprints))]


def reference_groups(rows):
    ids, texts = zip(*sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)))
    fingerprints = list(map(plain_fingerprint, texts))
    assignments = zip(ids, fingerprints, reference_components(fingerprints))
    return [
        (doc_id, f"{fingerprint:016x}", ids[root])
        for doc_id, fingerprint, root in assignments
    ]


def make_clustered_fingerprints(n_clusters, cluster_size, max_flips):
    """Generate fingerprint clusters by flipping up to `max_flips` bits of each random centre."""
    rng = np.random.default_rng(n_clusters)
    fingerprints = rng.integers(0, 2**64, n_clusters, np.uint64).repeat(cluster_size)
    for _ in range(max_flips):
        fingerprints ^= rng.choice(pivots.BIT_MASKS, len(fingerprints)) * (
            rng.random(len(fingerprints)) < 0.7
        )
    return fingerprints


def make_fingerprints_df(spark, fingerprints):
    columns = {
        "doc_id": np.arange(len(fingerprints)),
        "fingerprint": fingerprints.view(np.int64),
    }
    return spark.createDataFrame(pa.table(columns))


@given(
    st.lists(
        st.none() | st.text("aAbÉ\xa0  \n\v\x1c", max_size=30), min_size=1, max_size=5
    )
)
@settings(deadline=None)
def test_fingerprints_match_reference_implementation(texts):
    actual = (
        simhash.fingerprints(pa.array(texts, pa.string())).to_numpy().view(np.uint64)
    )
    assert actual.tolist() == list(map(plain_fingerprint, texts))


def test_candidates_are_exactly_the_pairs_within_radius_at_every_pivot():
    config = PivotSearchConfig()
    fingerprints = np.unique(make_clustered_fingerprints(150, 4, 4))
    pivot_distances = config.table(fingerprints).reshape(-1, len(fingerprints))
    lower_bounds = np.abs(
        pivot_distances[:, :, None] - pivot_distances[:, None, :]
    ).max(axis=0)
    assert (
        lower_bounds <= np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    ).all()
    chunks = pivots.iter_candidate_pairs(
        np.zeros_like(fingerprints), fingerprints, config
    )
    candidate_pairs = sorted(sorted(pair) for chunk in chunks for pair in zip(*chunk))
    assert (
        candidate_pairs
        == fingerprints[np.argwhere(np.triu(lower_bounds <= 3, 1))].tolist()
    )
    assert 100 < len(candidate_pairs) < 2 * len(fingerprints)


@pytest.mark.parametrize(
    "search",
    [
        PivotSearchConfig(),
        PivotSearchConfig(cell_size=150),
        PivotSearchConfig(6, 3, 600),
        PivotSearchConfig(0),
    ],
)
def test_clusters_and_long_chain_match_brute_force(spark, search):
    chain = np.bitwise_or.accumulate(pivots.BIT_MASKS)[::3]
    fingerprints = np.concatenate(
        [
            make_clustered_fingerprints(1, 1200, 9),
            make_clustered_fingerprints(300, 4, 5),
            chain,
        ]
    )
    groups_df = simhash.group_fingerprints(
        make_fingerprints_df(spark, fingerprints), search
    ).orderBy("doc_id")
    assert column(groups_df, "component_id") == reference_components(
        fingerprints, search.radius
    )


def test_large_near_duplicate_cluster_is_split_within_cell_size_limit(spark):
    cluster_df = make_fingerprints_df(
        spark, np.unique(make_clustered_fingerprints(1, 9000, 7))
    )
    config = PivotSearchConfig(cell_size=500)
    cell_sizes = column(
        pivots.assign_to_cells(cluster_df, config).groupBy("cell").count(), "count"
    )
    assert max(cell_sizes) <= 500 and sum(cell_sizes) < 20 * 9000


def test_sample_with_truncated_duplicates_matches_brute_force(
    spark, sample_dir, tmp_path
):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read(sample_dir, "documents").to_pylist()
    ]
    rows += [(-1 - doc_id, text[:-20]) for doc_id, text in rows[::3]]
    pq.write_table(documents(spark, *rows).toArrow(), tmp_path / "documents.parquet")
    expected = reference_groups(rows)
    assert (
        len({row[2] for row in expected})
        < len({row[1] for row in expected})
        < len(rows)
    )
    assert_rows_equal(queries.fingerprint_groups(spark, tmp_path), expected)


def test_edge_case_rows_are_grouped_using_full_text(spark):
    base_text = random_text(1, 2000)
    long_text = random_text(2, 200_000)
    rows = [
        (None, base_text),
        (7, base_text),
        (7, base_text),
        (9, base_text + " x"),
        (9, "tied votes of two"),
        (3, None),
    ]
    rows += [
        (None, "alone"),
        (-1, ""),
        (8, " \n"),
        (4, long_text),
        (5, long_text + " w" * 70_000),
    ]
    groups_df = simhash.simhash_groups(
        with_conflicting_columns(documents(spark, *rows))
    )
    hex_fingerprint = simhash.as_hex(groups_df["fingerprint"])
    assert_rows_equal(
        groups_df.withColumn("fingerprint", hex_fingerprint), reference_groups(rows)
    )


def test_deduplication_keeps_only_group_representatives(spark):
    base_text = random_text(1, 2000)
    rows = [
        (None, base_text),
        (7, base_text),
        (7, base_text),
        (9, base_text + " x"),
        (9, "tied votes of two"),
        (3, None),
    ]
    rows += [(None, "alone"), (-1, ""), (8, " \n"), (4, random_text(2, 200_000))]
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, group_id in reference_groups(rows)
        if doc_id == group_id
    }
    expected = [
        row
        for row in rows
        if (row[0], f"{plain_fingerprint(row[1]):016x}") in representatives
    ]
    assert [doc_id for doc_id, _ in expected] == [7, 7, 9, None, -1, 4]
    assert_rows_equal(
        simhash.drop_fingerprint_duplicates(
            with_conflicting_columns(documents(spark, *rows))
        ),
        with_conflicting_columns(documents(spark, *expected)),
    )


def test_empty_input_returns_no_rows_and_invalid_radius_raises(spark):
    assert simhash.simhash_groups(documents(spark)).collect() == []
    assert simhash.drop_fingerprint_duplicates(documents(spark)).collect() == []
    with pytest.raises(ValueError, match="radius=64"):
        PivotSearchConfig(radius=64)
