"""Tests for near-duplicate detection: signatures, prefix filtering, connected components and the full pipeline."""

import random
from itertools import combinations

import numpy as np
import pytest

from labelgraph.llm import (
    arrays,
    near_duplicates,
    prefix_filter,
    queries,
    queries_sql,
    superminhash,
)
from labelgraph.llm.components import connected_components
from labelgraph.llm.prefix_filter import (
    find_cross_group_prefixes,
    find_cross_group_links,
)
from tests.llm.support import (
    documents,
    random_text,
    read,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_row_multiset, make_df

pytestmark = pytest.mark.side_by_side


def reference_signature(elements, size):
    """Compute a SuperMinHash signature with a full permutation per element and no early stopping."""
    signature = [2**64] * size
    for element in elements:
        slots = list(range(size))
        for rank in range(size):
            random_bits = int(arrays.draw(np.array([element]), rank)[0])
            swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 32 | random_bits & 0xFFFFFFFF
            )
    return signature


def random_hashes(*shape):
    return np.random.default_rng(shape).integers(0, 2**63, shape, np.uint64)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_shingles_df(spark, shingle_sets, roots):
    rows = (
        (n, root, sorted(shingles))
        for n, (shingles, root) in enumerate(zip(shingle_sets, roots))
    )
    return make_df(spark, "node long, root long, shingles array<long>", *rows)


def reference_components(edges):
    """Return the connected components with more than one node."""
    components = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return {component for component in components if len(component) > 1}


def test_early_stopping_does_not_change_signatures():
    shingle_sets = [random_hashes(n) for n in (1, 2, 7, 40, 300)]
    expected = [reference_signature(shingles, 24) for shingles in shingle_sets]
    assert superminhash.signatures(shingle_sets, 24).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = random_hashes(500, 40)
    left, right = (
        superminhash.signatures(list(x), 160) for x in (unions[:, 5:], unions[:, :-5])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.7 * 0.75 * 0.25 / 160
    assert (
        (superminhash.band_keys(left, 40) == superminhash.band_keys(right, 40))
        .any(axis=1)
        .all()
    )


def test_finds_connected_components_across_many_small_partitions(spark):
    groups = [range(200), range(1000, 1150), range(2000, 2008), range(-2, 0)]
    edges = [(n, n + 1) for n in range(199)] + [(1000, n) for n in groups[1]]
    edges += [*combinations(groups[2], 2), (-1, -2), (-2, -1)]
    edges = make_df(spark, "a long, b long", *edges).repartition(8)
    nodes_by_root = {}
    for node, root in connected_components(edges, links_per_task=60).collect():
        nodes_by_root.setdefault(root, []).append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(map(list, groups))


@pytest.mark.parametrize(
    ("ranked_shingles", "sets_per_block"), [(3, 1), (1000, 4), (1000, 500)]
)
def test_prefix_filtering_connects_exactly_the_groups_with_similar_sets(
    spark, ranked_shingles, sets_per_block
):
    rng = random.Random(sets_per_block)
    shingle_sets = [set(rng.sample(range(22), rng.randint(1, 15))) for _ in range(400)]
    roots = [rng.choice([0, n // 2, n, n, n]) for n in range(len(shingle_sets))]
    similar_pairs = [
        (roots[a], roots[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    shingle_sets = make_shingles_df(spark, shingle_sets, roots)
    result = find_cross_group_links(shingle_sets, 75, ranked_shingles, sets_per_block)
    assert len(reference_components(similar_pairs)) > 10 and reference_components(
        to_row_multiset(result)
    ) == reference_components(similar_pairs)


def test_common_passage_produces_no_candidates(spark):
    shingle_sets = [{*range(80), *range(100 * n, 100 * n + 20)} for n in range(1, 300)]
    assert (
        find_cross_group_prefixes(
            make_shingles_df(spark, shingle_sets, range(300)), 75
        ).collect()
        == []
    )


def test_sample_matches_brute_force(spark, sample_dir):
    expected = run_sql(
        queries_sql.DUPLICATE_GROUPS, documents=read(sample_dir, "documents")
    )
    assert_rows_equal(queries.duplicate_groups(spark, sample_dir), expected)


def test_skewed_buckets_chains_and_borderline_pairs_match_brute_force(spark):
    words = random_text(1, 400).split()
    passage = random_text(2, 60)
    long_text = random_text(3, 5000)
    texts = [apply_random_edits(random_text(4, 90), n, 1 + n % 3) for n in range(150)]
    texts += [f"{passage} {random_text(n, n % 25)}" for n in range(100, 220)]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 200, 7)]
    texts += [" ".join(words[300:end]) for end in (307, 308, 378, 404)]
    texts += [
        "a b",
        " A\tb\n",
        "b a",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    texts += [None, None, "", " ", long_text, apply_random_edits(long_text, 0, 50)]
    docs = documents(spark, *enumerate(texts, -5))
    expected = run_sql(queries_sql.DUPLICATE_GROUPS, documents=docs.toArrow())
    assert_rows_equal(
        near_duplicates.near_duplicate_groups(docs.repartition(5)), expected
    )


def test_template_variants_match_brute_force_without_all_pairs_comparison(
    spark, monkeypatch
):
    replicated_row_counts = []
    original_compare = prefix_filter._compare

    def spy_compare(tiles_df, sets_df, percent):
        replicated_row_counts.append(
            tiles_df.selectExpr("explode(tile) AS block").join(sets_df, "block").count()
        )
        return original_compare(tiles_df, sets_df, percent)

    monkeypatch.setattr(prefix_filter, "_compare", spy_compare)
    rng = random.Random(0)
    template_parts = [random_text(n, 9) for n in range(10)]
    texts = [
        " ".join(f"{part} {rng.randrange(3)}" for part in template_parts)
        for _ in range(700)
    ]
    docs = documents(spark, *enumerate(texts))
    expected = run_sql(queries_sql.DUPLICATE_GROUPS, documents=docs.toArrow())
    assert_rows_equal(near_duplicates.near_duplicate_groups(docs), expected)
    assert len(replicated_row_counts) > 1 and sum(replicated_row_counts) < 12 * len(
        texts
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark)).collect() == []


def test_rows_with_null_or_duplicate_ids_are_grouped_by_text(spark):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    long_text = random_text(3, 500_000)
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (9, text_a + " x"),
        (9, text_b),
        (None, "alone"),
        (3, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, *rows, (4, long_text), (5, long_text + " x"))
    )
    assert_rows_equal(
        near_duplicates.near_duplicate_groups(docs).drop("n_shingles"),
        [(None, 7, False), (7, 7, True), (7, 7, True), (9, 7, False), (9, 9, True)]
        + [(None, None, True), (3, 3, True), (4, 4, True), (5, 4, False)],
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[1], *rows[4:], (4, long_text)]
    )
