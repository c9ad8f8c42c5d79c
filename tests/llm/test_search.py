"""Tests for exact top-k search."""

import math
import random

import pytest

from labelgraph.llm import queries, queries_sql, search
from tests.llm.support import read, run_sql, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.side_by_side

SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"


def test_nearest_embeddings_match_brute_force(spark, large_dir):
    expected = run_sql(
        queries_sql.NEAREST_EMBEDDINGS, embeddings=read(large_dir, "embeddings")
    )
    assert_rows_equal(queries.nearest_embeddings(spark, large_dir), expected)


def test_sparse_vectors_with_many_ties_match_brute_force_across_blocks(spark):
    rng = random.Random(0)
    terms = [0] * 60 + [*range(-40, 40), 2**50]
    vectors = {
        vec_id: {term: rng.choice([-1, 1, 2]) for term in rng.sample(terms, vec_id % 5)}
        for vec_id in range(-20, 180)
    }
    expected = []
    for query_id in range(-18, 180, 9):
        query_weights = vectors[query_id].items()
        candidates = [
            (-sum(w * v.get(t, 0) for t, w in query_weights), vec_id)
            for vec_id, v in vectors.items()
        ]
        top_matches = sorted(pair for pair in candidates if pair[1] != query_id)[:6]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        ]
    df = make_df(
        spark,
        SPARSE_VECTOR_SCHEMA,
        *((vec_id, list(v), list(v.values())) for vec_id, v in vectors.items()),
    )
    result_df = search.top_k(df.filter("id % 9 = 0"), df, 6, True, 2, rows_per_block=40)
    assert_rows_equal(result_df, expected)


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    vectors_df = make_df(
        spark,
        "vec_id long, embedding array<float>",
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (2, [1.0]),
        (2, [2.0]),
        (3, []),
        (4, [0.0, 1.0] + [0.0] * 100_000),
        (None, [9.0, 9.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
    )
    quantized_df = search.quantize(
        with_conflicting_columns(vectors_df), "vec_id", "embedding", 256
    )
    expected = [
        (1, 1, 2, 128 * 256),
        (1, 2, 1, 128 * 128 + 1),
        (1, 3, 3, 0),
        (1, 4, 4, -256),
    ]
    assert_rows_equal(
        search.top_k(quantized_df.filter("id = 1"), quantized_df, 5, rows_per_block=1),
        expected,
    )


def test_large_magnitude_vectors_rank_exactly_unless_returned_score_overflows(spark):
    vectors = [
        (0, [1.0, 1.0]),
        (1, [2e7, 0.0]),
        (2, [1e30, -1e30]),
        (3, [-1e30, 0.0]),
        (4, [0.5]),
    ]
    quantized_df = search.quantize(
        make_df(spark, "id long, v array<float>", *vectors), "id", "v", 256
    )
    result_df = search.top_k(
        quantized_df.filter("id = 0"), quantized_df, 3, skip_own_id=True
    )
    assert_rows_equal(
        result_df, [(0, 1, 1, 2 * 10**7 * 256**2), (0, 2, 4, 128 * 256), (0, 3, 2, 0)]
    )
    with pytest.raises(Exception, match="row 3 for query 0 overflows"):
        search.top_k(quantized_df.filter("id = 0"), quantized_df, 5).collect()


def test_empty_queries_or_corpus_returns_no_rows(spark):
    vectors_df = make_df(spark, SPARSE_VECTOR_SCHEMA, (1, [1], [1]))
    empty_df = make_df(spark, SPARSE_VECTOR_SCHEMA)
    assert (
        search.top_k(vectors_df, empty_df, 3).collect()
        == search.top_k(empty_df, vectors_df, 3).collect()
        == []
    )
