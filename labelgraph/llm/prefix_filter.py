"""Find all links between groups of shingle sets using prefix filtering (Xiao et al., 2008).

With shingles in one global order, rarest first, two similar sets must share a prefix shingle.
Sets that share only boilerplate therefore never become candidates, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from labelgraph.llm import arrays
from labelgraph.llm.components import connected_components, union_find
from labelgraph.llm.frames import materialize_keys
from labelgraph.operators.joins import attach, salted_join, union_tables
from labelgraph.runtime import materialize, materialize_measured

# Only this many of the most frequent shingles are ranked by frequency. All others sort before them,
# in hash order. The choice of order does not affect which similar pairs are found.
RANKED_SHINGLES = 1_000_000
SHINGLES_PER_BLOCK = 1 << 19
SETS_PER_BLOCK = 512
SETS_PER_SLICE = 20_000
MATRIX_COLUMNS = 4096
# Above this many tiles per block, a sample of the tiles is compared first.
TILES_PER_BLOCK = 2


def _select_prefix_shingles(
    shingle_sets: DataFrame, percent: int, ranked_shingles: int
) -> DataFrame:
    """Return each set's prefix shingles, with `left` counting the shingle and those after it."""
    frequent_shingles = (
        shingle_sets.select(explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "shingle")
        .limit(ranked_shingles)
        .toArrow()
    )
    # If every shared shingle fits within the limit, the rest are unique and cannot produce a pair.
    min_count = 2 if len(frequent_shingles) < ranked_shingles else 1
    counts_broadcast = shingle_sets.sparkSession.sparkContext.broadcast(
        [c.combine_chunks() for c in frequent_shingles.columns]
    )

    def extract_block_prefixes(block: pa.RecordBatch) -> pa.RecordBatch:
        shingles = block["shingles"].flatten()
        sizes = block["shingles"].value_lengths().to_numpy()
        top_shingles, top_counts = counts_broadcast.value
        counts = (
            top_counts.take(pc.index_in(shingles, top_shingles)).fill_null(1).to_numpy()
        )
        set_indices = np.repeat(np.arange(len(block)), sizes)
        order = np.lexsort((counts, set_indices))
        set_size = sizes[set_indices].astype(np.int64)
        n_remaining = arrays.offsets(sizes)[set_indices + 1] - np.arange(
            len(set_indices)
        )
        keep_mask = (100 * n_remaining >= percent * set_size) & (
            counts[order] >= min_count
        )
        columns = [
            shingles.take(order[keep_mask]),
            pa.array(set_size[keep_mask]),
            pa.array(n_remaining[keep_mask]),
        ]
        columns += block.select(["node", "root"]).take(set_indices[keep_mask]).columns
        return pa.record_batch(
            columns, names=["shingle", "size", "left", "node", "root"]
        )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch["shingles"].value_lengths().to_numpy())
            yield from (
                extract_block_prefixes(batch[rows])
                for rows in arrays.runs(ends // SHINGLES_PER_BLOCK)
            )

    return shingle_sets.mapInArrow(
        extract_prefixes, "shingle long, size long, left long, node long, root long"
    )


def _meets_jaccard_threshold(
    percent: int,
    intersection_size: Column | np.ndarray,
    total_size: Column | np.ndarray,
):
    """Check the Jaccard threshold given two sets' intersection size and the sum of their sizes."""
    return (100 + percent) * intersection_size >= percent * total_size


def find_cross_group_prefixes(
    shingle_sets: DataFrame, percent: int, ranked_shingles: int = RANKED_SHINGLES
) -> DataFrame:
    """Return the prefix shingles on which a set could match a set with a different root.

    `in_largest` indicates whether the set's root is the most frequent one for that shingle.
    """
    return _filter_cross_group_prefixes(
        materialize(
            _select_prefix_shingles(shingle_sets, percent, ranked_shingles), "prefixes"
        ),
        percent,
    )


def _filter_cross_group_prefixes(prefixes: DataFrame, percent: int) -> DataFrame:
    cross_group_shingles = (
        prefixes.groupBy("shingle", "root")
        .agg(F.count("*").alias("members"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            max_by("root", struct("members", "root")).alias("largest"),
            F.min("smallest").alias("smallest"),
            F.sum("members").alias("members"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    in_largest = col("root") == col("largest")
    return (
        attach(prefixes, cross_group_shingles, ["shingle"], "inner")
        .filter(
            _meets_jaccard_threshold(
                percent, col("left"), col("size") + col("smallest")
            )
        )
        .select(*prefixes.columns, "members", in_largest.alias("in_largest"))
    )


def _assign_blocks(prefixes: DataFrame, sets_per_block: int) -> DataFrame:
    """Assign each node to a bounded-size `block`, grouping by its most frequent prefix shingle."""
    top_shingle = F.max(struct("members", "shingle", "in_largest"))
    nodes = prefixes.groupBy("node", "root", "size").agg(
        xxhash64(top_shingle).alias("anchor")
    )
    blocks_needed = greatest(
        F.count("*") / sets_per_block, F.sum("size") / SHINGLES_PER_BLOCK
    )
    block_counts = nodes.groupBy("anchor").agg(ceil(blocks_needed).alias("n_blocks"))
    block_id = xxhash64("anchor", pmod(xxhash64("node"), "n_blocks"))
    return attach(nodes, block_counts, ["anchor"], "inner").select(
        "node", "root", block_id.alias("block")
    )


def _find_candidate_tiles(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return the block pairs, as `tile`, that may contain two similar sets with different roots."""
    postings = prefixes.groupBy("shingle", "block").agg(
        bool_or(_meets_jaccard_threshold(percent, col("left"), 2 * col("size"))).alias(
            "early"
        ),
        bool_and("in_largest").alias("in_largest"),
        when(F.min("root") == F.max("root"), F.min("root")).alias("only_root"),
    )
    # The smaller set of a pair must contain the shingle early in its prefix. Join it to every other
    # set with that shingle, or only to those outside the largest group if it belongs to that group.
    smaller = postings.filter("early").withColumn(
        "meeting", xxhash64("shingle", "in_largest")
    )
    probe_flags = when(col("in_largest"), lit([False])).otherwise(lit([False, True]))
    larger = postings.withColumn("visitor", explode(probe_flags)).selectExpr(
        "xxhash64(shingle, visitor) AS meeting",
        "block AS other",
        "only_root AS other_root",
    )
    return (
        salted_join(smaller, larger, "meeting", spread_by="block")
        .filter("(only_root = other_root) IS NOT TRUE")
        .select(array_distinct(sort_array(array("block", "other"))).alias("tile"))
        .distinct()
    )


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Compute a tile's intersection sizes by matrix products and link the roots of similar sets."""
    shingle_sets = tile["shingles"].combine_chunks()
    roots = tile["root"].to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    codes = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[codes]]
    chunk_ids, columns = np.divmod(
        arrays.offsets(is_shared)[codes[is_shared[codes]]], MATRIX_COLUMNS
    )
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence_matrix = np.zeros(
            (len(shingle_sets), columns[in_chunk].max() + 1), np.float32
        )
        incidence_matrix[set_indices[in_chunk], columns[in_chunk]] = 1
        intersection_sizes += incidence_matrix @ incidence_matrix.T
    a, b = np.nonzero(
        _meets_jaccard_threshold(percent, intersection_sizes, sizes[:, None] + sizes)
        & (roots[:, None] < roots)
    )
    return pa.table(union_find(roots[a], roots[b]), names=["a", "b"])


def _compare(tiles: DataFrame, blocked_sets: DataFrame, percent: int) -> DataFrame:
    tile_blocks = tiles.withColumn("block", explode("tile"))
    tile_sets = salted_join(tile_blocks, blocked_sets, "block", "tile", SETS_PER_SLICE)
    return tile_sets.groupBy("tile").applyInArrow(
        lambda tile: _link_tile(tile, percent), "a long, b long"
    )


def _sample_tile_per_block(tiles: DataFrame, seed: int) -> DataFrame:
    random_tile = min_by("tile", xxhash64("tile", "block", lit(seed))).alias("tile")
    sampled_tiles = (
        tiles.withColumn("block", explode("tile")).groupBy("block").agg(random_tile)
    )
    return materialize(sampled_tiles.select("tile").distinct(), "tiles")


def _update_roots(rows: DataFrame, merged: DataFrame) -> DataFrame:
    with_new_roots = attach(rows, merged.toDF("root", "new_root"), ["root"])
    return with_new_roots.withColumn("root", coalesce("new_root", "root")).drop(
        "new_root"
    )


def find_cross_group_links(
    shingle_sets: DataFrame,
    percent: int,
    ranked_shingles: int = RANKED_SHINGLES,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return links `a, b` connecting the roots of all sets with Jaccard similarity >= `percent`.

    `shingle_sets` has `node`, `root` and sorted `shingles`. Sets that pass the filter are compared
    two blocks at a time, and each task returns only a spanning forest, so set pairs are never
    emitted. Blocks in a shingle's largest group are not compared with each other.

    Variants of one template would require an all-pairs comparison of blocks. To avoid this, each
    round samples one tile per block while there are many tiles. Merged groups need no further
    comparison, so the tiles are then recomputed. Once a round merges few groups, all remaining
    tiles are compared.
    """
    candidates = find_cross_group_prefixes(shingle_sets, percent, ranked_shingles)
    links = []
    keep_sampling = True
    for iteration in count():
        prefixes, n_groups = materialize_measured(
            candidates, "entries", approx_count_distinct("root")
        )
        blocks, _ = materialize_keys(_assign_blocks(prefixes, sets_per_block), "blocks")
        tiles, n_tiles = materialize_measured(
            _find_candidate_tiles(
                attach(prefixes, blocks.drop("root"), ["node"], "inner"), percent
            ),
            "tiles",
            F.count("*"),
        )
        blocked_sets = shingle_sets.drop("root").join(blocks, "node")
        if (
            not keep_sampling
            or n_tiles <= TILES_PER_BLOCK * blocks.select("block").distinct().count()
        ):
            return union_tables([*links, _compare(tiles, blocked_sets, percent)])
        merged = connected_components(
            _compare(_sample_tile_per_block(tiles, iteration), blocked_sets, percent)
        )
        links.append(merged.toDF("a", "b"))
        keep_sampling = 8 * merged.filter("node != root").count() > n_groups
        candidates = _filter_cross_group_prefixes(
            _update_roots(prefixes.drop("members", "in_largest"), merged), percent
        )
