"""Exact top-k inner product search with term-at-a-time scoring (Turtle and Flood, 1995).

Rows and queries are hash-partitioned into blocks. Each task takes one block of each and builds an
inverted index of its rows. Each query then accumulates its terms' weighted postings into a dense
array with one score per row, and picks the top k by partial selection. A block emits only k rows
per query.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    concat,
    desc,
    explode,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    rint,
    sequence,
    transform,
    when,
    xxhash64,
)

from labelgraph.llm import arrays
from labelgraph.operators.ordering import first_row, top_k_per_key
from labelgraph.runtime import materialize_measured

INT64_INFO = np.iinfo(np.int64)
# Scores outside the long range are clamped and flagged with an `overflow` of 1 or -1.
SEARCH_RESULT_SCHEMA = "query_id long, id long, score long, overflow long"


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Quantize dense vectors to sparse `id, terms, weights` rows of non-zero `floor(scale * x)`.

    Weights are integer-valued doubles, so they are exact at any magnitude. A vector is dropped
    only if it is null or contains a null or non-finite component.
    """

    def scale_and_floor(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return rint(scaled) - (rint(scaled) > scaled).cast("int")

    is_finite = forall(vector_column, lambda x: F.abs(x) < math.inf)
    rows = vectors.filter(is_finite).select(
        col(id_column).cast("long").alias("id"),
        transform(vector_column, scale_and_floor).alias("dense"),
    )
    terms = array_compact(transform("dense", lambda x, i: when(x != 0, i.cast("long"))))
    return rows.select(
        "id", terms.alias("terms"), array_remove("dense", 0.0).alias("weights")
    )


def _max_abs_weight(rows: pa.Table) -> float:
    extremes = pc.min_max(pc.list_flatten(rows["weights"])).as_py().values()
    return max(abs(weight or 0) for weight in extremes)


def _build_postings(
    rows: pa.Table, dtype: type
) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Build an inverted index from each term to its row indices and weights of integer `dtype`.

    Frequent terms use a dense array with a weight for every row, which is faster to accumulate.
    """
    term_lists = rows["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    row_indices = pc.list_parent_indices(term_lists).to_numpy()[order]
    weights = rows["weights"].combine_chunks().flatten().to_numpy()[order]
    weights = (
        np.frompyfunc(int, 1, 1)(weights) if dtype is object else weights.astype(dtype)
    )
    postings = {}
    for run in arrays.runs(terms):
        indices, values = row_indices[run], weights[run]
        if 4 * len(indices) > len(rows):
            dense = np.zeros(len(rows), dtype)
            dense[indices] = values
            indices, values = slice(None), dense
        postings[int(terms[run.start])] = indices, values
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]


def _search_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Find each query's top k rows in a block, using Python ints if int64 could overflow."""
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    max_weight = _max_abs_weight(rows)
    get_postings = cache(lambda dtype: _build_postings(rows, dtype))
    results = [np.zeros((4, 0), np.int64)]
    for query_id, terms, weights in zip(
        queries["id"], queries["terms"], queries["weights"]
    ):
        weights = list(map(int, weights.as_py()))
        dtype = (
            np.int64
            if (sum(map(abs, weights)) + 1) * (int(max_weight) + 1) <= INT64_INFO.max
            else object
        )
        scores = np.zeros(len(ids), dtype)
        postings = get_postings(dtype)
        for term, weight in zip(terms.as_py(), weights):
            if term in postings:
                indices, values = postings[term]
                scores[indices] += weight * values
        top = _top_k_indices(scores, k)
        clamped = scores[top].clip(INT64_INFO.min, INT64_INFO.max)
        query_ids = np.full(len(top), query_id.as_py())
        overflow = np.sign(scores[top] - clamped)
        results.append(np.array([query_ids, ids[top], clamped, overflow], np.int64))
    return pa.table(
        list(np.hstack(results)), names=["query_id", "id", "score", "overflow"]
    )


def _assign_blocks(
    rows: DataFrame, block_size: int
) -> tuple[DataFrame, Column, Column]:
    """Materialize one row per id and return it with columns for its block id and all block ids."""
    typed = rows.select(
        col("id").cast("long"), col("terms").cast("array<long>"), "weights"
    )
    values = concat(array("id"), "terms", "weights")
    valid = typed.filter(forall(values, lambda x: x.isNotNull()))
    deduplicated = first_row(valid, ["id"], ["terms", "weights"])
    materialized, count = materialize_measured(deduplicated, "vectors", F.count("*"))
    n_blocks = count // block_size + 1
    block_id = pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    return materialized, block_id, explode(sequence(lit(0), lit(n_blocks - 1)))


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    skip_own_id: bool = False,
    queries_per_block: int = 4096,
    rows_per_block: int = 16384,
) -> DataFrame:
    """Return each query's top `k` rows by inner product as `query_id, rank, id, score`.

    Both inputs need `id`, distinct integer `terms` and integer-valued `weights`; other columns are
    ignored. Every row is scored, so one that shares no term with the query scores 0 and can still
    rank in the top `k`. Ties are broken by lowest id, and with fewer than `k` rows all are
    returned. If either input is empty, so is the result.

    Rows containing a null are dropped. Rows with the same id are deduplicated, keeping the one
    whose terms and weights sort first. Vectors may have any length and magnitude; an error is
    raised only if a returned score overflows a long.
    """
    queries, query_block, all_query_blocks = _assign_blocks(queries, queries_per_block)
    rows, row_block, all_row_blocks = _assign_blocks(rows, rows_per_block)
    keys = ["query_block", "row_block"]
    tiled_queries = queries.select(
        "*", query_block.alias(keys[0]), all_row_blocks.alias(keys[1])
    )
    tiled_rows = rows.select(
        "*", all_query_blocks.alias(keys[0]), row_block.alias(keys[1])
    )
    tiles = tiled_queries.groupBy(keys).cogroup(tiled_rows.groupBy(keys))
    candidates = tiles.applyInArrow(
        lambda q, r: _search_block(q, r, k + skip_own_id), SEARCH_RESULT_SCHEMA
    )
    if skip_own_id:
        candidates = candidates.filter("id != query_id")
    ranked = top_k_per_key(
        candidates, ["query_id"], [desc("overflow"), desc("score"), "id"], k
    )
    error_msg = format_string(
        "the score of row %d for query %d overflows", "id", "query_id"
    )
    score = when(col("overflow") == 0, col("score")).otherwise(raise_error(error_msg))
    return ranked.select("query_id", "rank", "id", score.alias("score"))
