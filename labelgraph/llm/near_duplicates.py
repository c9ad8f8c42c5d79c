"""Group near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

1. Deduplicate documents with the same shingle set into one node, so copies add no further work.
2. Assign nodes whose signatures match in a band to the same LSH bucket.
3. Compare each node's full shingle set with its bucket's representative only. This resolves a
   bucket of near duplicates of any size with one comparison per member.
4. If a bucket still contains several groups, use prefix filtering to find all links between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
)

from labelgraph.llm import arrays, superminhash
from labelgraph.llm.components import connected_components
from labelgraph.llm.frames import (
    limit_arrow_batch_size,
    row_key,
    materialize_keys,
    pack_row,
    drop_rejected_rows,
)
from labelgraph.llm.prefix_filter import find_cross_group_links
from labelgraph.operators.joins import attach
from labelgraph.runtime import materialize, materialize_measured

SIGNATURE_SCHEMA = (
    "row_key struct<doc_id: long, text_hash: long>, set_key binary, n_shingles long, "
    "buckets array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle Jaccard similarity is at least `percent`.

    With the default bands, LSH misses a pair at exactly 75% with probability below 1e-6.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_size: int = 4


def _to_int64_list_array(rows: list[np.ndarray] | np.ndarray) -> pa.ListArray:
    offsets = arrays.offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.blocks(batches):
        shingle_sets = superminhash.shingle_sets(
            block["text"], similarity.shingle_words
        )
        signatures = superminhash.signatures(
            shingle_sets, similarity.bands * similarity.band_size
        )
        columns = {
            "row_key": block["row_key"],
            "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "buckets": _to_int64_list_array(
                superminhash.band_keys(signatures, similarity.bands)
            ),
        }
        yield pa.record_batch(columns)


def _compute_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.blocks(batches):
        shingle_sets = superminhash.shingle_sets(block["text"], width)
        yield pa.record_batch(
            {"node": block["node"], "shingles": _to_int64_list_array(shingle_sets)}
        )


def _min_row_key() -> Column:
    """Return the key of the row with the smallest id, ordering nulls last."""
    return min_by("row_key", struct(col("row_key.doc_id").isNull(), "row_key"))


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes with shared `buckets`, and the total size of those buckets as `company`."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = memberships.groupBy("bucket").count().filter("count > 1")
    return (
        attach(memberships, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
    )


def _pair_with_representatives(memberships: DataFrame) -> DataFrame:
    """Pair each node with its buckets' representatives, the members with the highest `company`."""
    representative = max_by("node", struct("company", "node")).alias("b")
    paired = attach(
        memberships,
        memberships.groupBy("bucket").agg(representative),
        ["bucket"],
        "inner",
    )
    return paired.select(col("node").alias("a"), "b").filter("a != b").distinct()


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold."""
    for side in ("a", "b"):
        pairs = attach(pairs, shingle_sets.toDF(side, f"{side}_set"), [side], "inner")
    intersection_size = size(array_intersect("a_set", "b_set")).cast("long")
    total_size = size("a_set").cast("long") + size("b_set")
    return pairs.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("a", "b")


def _find_unresolved_nodes(memberships: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes, with their roots, in buckets that may still have undetected links."""
    with_roots = attach(memberships, roots, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )
    mixed_buckets = (
        with_roots.groupBy("bucket")
        .agg(((count("*") > 2) & (F.min("root") != F.max("root"))).alias("mixed"))
        .filter("mixed")
    )
    return (
        attach(with_roots, mixed_buckets, ["bucket"], "inner")
        .select("node", "root")
        .distinct()
    )


def _find_component_roots(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component `root` of every `node` that is linked to another."""
    candidates = materialize(_find_candidate_nodes(nodes), "suspects")
    memberships = candidates.select(
        "node", "company", explode("buckets").alias("bucket")
    )
    candidate_keys, _ = materialize_keys(
        nodes.join(candidates, "node", "left_semi").select("row_key", "node"), "wanted"
    )
    shingle_sets = materialize(
        attach(texts, candidate_keys, ["row_key"], "inner")
        .select("node", "text")
        .distinct()
        .mapInArrow(
            partial(_compute_shingles, similarity.shingle_words),
            "node long, shingles array<long>",
        ),
        "sets",
    )
    roots = connected_components(
        _verify_pairs(
            _pair_with_representatives(memberships), shingle_sets, similarity.percent
        )
    )
    unresolved, n_unresolved = materialize_keys(
        _find_unresolved_nodes(memberships, roots), "unsettled"
    )
    if n_unresolved == 0:
        return roots
    cross_group_links = find_cross_group_links(
        shingle_sets.join(unresolved, "node"), similarity.percent
    )
    return connected_components(cross_group_links.union(roots))


def _select_canonical_rows(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `row_key`, `n_shingles` and its group's canonical row key as `keeper`."""
    texts = limit_arrow_batch_size(docs).select(row_key(), "text")
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, similarity), SIGNATURE_SCHEMA),
        "signatures",
    )
    nodes = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(_min_row_key().alias("row_key"), first("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id()),
        "nodes",
    )
    with_roots = nodes.join(
        _find_component_roots(texts, nodes, similarity), "node", "left"
    ).select("set_key", "row_key", coalesce("root", "node").alias("root"))
    canonical_by_root = with_roots.groupBy("root").agg(_min_row_key().alias("keeper"))
    canonical_by_set = attach(with_roots, canonical_by_root, ["root"], "inner").select(
        "set_key", "keeper"
    )
    return attach(signatures, canonical_by_set, ["set_key"]).select(
        "row_key", "n_shingles", coalesce("keeper", "row_key").alias("keeper")
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for each row of `docs` (`doc_id, text`).

    `component_id` is the smallest id in the row's connected component, and `kept` is true if it
    equals the row's id. Null texts and texts without words are never linked. Rows are grouped by
    text only: duplicate rows get the same result, and rows with null ids are grouped as usual.
    `component_id` is null only if every id in the group is null. All shingles are compared,
    regardless of text length. Empty input produces empty output, and other columns are ignored.
    """
    doc_id = col("row_key.doc_id")
    component_id = col("keeper.doc_id")
    return _select_canonical_rows(docs, similarity).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns.

    Texts without words are retained. Rows with the same id and text are deduplicated to one row.
    """
    duplicate_keys, n_repeated = materialize_measured(
        _select_canonical_rows(docs, similarity)
        .groupBy("row_key", (col("row_key") == col("keeper")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1"),
        "fates",
        count_if("stays"),
    )
    unique_docs = drop_rejected_rows(docs, duplicate_keys)
    if n_repeated == 0:
        return unique_docs
    keyed_rows = docs.select(pack_row(), row_key())
    repeated_rows = attach(
        keyed_rows, duplicate_keys.filter("stays"), ["row_key"], "left_semi"
    )
    deduplicated = repeated_rows.groupBy("row_key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
