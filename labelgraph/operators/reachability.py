"""Subclass reachability queries using interval labels (Agrawal, Borgida and Jagadish, 1989).

Cycles are condensed, and each component keeps one parent, giving a spanning forest. In preorder,
every subtree is one interval of positions. A term's label is its own interval plus those of the
subtrees it reaches through non-tree edges. A chain of any length thus needs one interval per term,
whereas its transitive closure has a row per pair. Label size depends only on the non-tree edges.

All passes use pointer doubling, so the number of iterations is logarithmic in the depth.
A term's intervals are partitioned into position blocks, which spreads a hub across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, struct

from labelgraph.operators.cycles import CondensedGraph
from labelgraph.operators.joins import (
    attach,
    range_join,
    salted_join,
    apply_bloom_filter,
)
from labelgraph.operators.ordering import totals_before
from labelgraph.runtime import materialize, materialize_measured
from labelgraph.schemas import PAIR_KEY

POSITIONS_PER_BLOCK = 1 << 18
POSITIONS_PER_BIN = 16


class IntervalLabels(NamedTuple):
    """The `position` of each `id`, and the `first` to `last` intervals of each position.

    Terms in the same cycle share a position. A term's intervals are disjoint and cover exactly
    the positions of the term and its descendants.
    """

    positions: DataFrame
    intervals: DataFrame


def _build_spanning_forest(condensed: CondensedGraph) -> DataFrame:
    """Map each component (`node`) to its parent with fewest children (`up`), usually the deepest."""
    with_fanout = attach(
        condensed.links, condensed.links.groupBy("parent").count(), ["parent"]
    )
    parents = with_fanout.groupBy("child").agg(
        min_by("parent", struct("count", "parent"))
    )
    nodes = condensed.groups.filter("id = group_id").selectExpr("id AS node")
    return nodes.join(parents.toDF("node", "up"), "node", "left")


def _compute_subtree_sizes(forest: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's subtree `size` and `parent`, and jump tables for 1, 2, 4... levels `up`."""
    nodes = forest.selectExpr("node", "up AS parent", "up", "1L AS size")
    jumps = []
    while True:
        nodes, n_active = materialize_measured(nodes, "subtrees", count("up"))
        if n_active == 0:
            return nodes.drop("up"), jumps
        active = nodes.filter("up IS NOT NULL")
        jumps.append(active.select("node", "up"))
        next_jump = attach(jumps[-1], jumps[-1].toDF("up", "further"), ["up"], "inner")
        increments = active.groupBy("up").sum("size").toDF("node", "gain")
        nodes = (
            nodes.join(next_jump.drop("up"), "node", "left")
            .join(increments, "node", "left")
            .selectExpr(
                "node", "parent", "further AS up", "size + coalesce(gain, 0) AS size"
            )
        )


def _compute_subtree_intervals(
    sizes: DataFrame, jumps: Sequence[DataFrame]
) -> tuple[DataFrame, int]:
    """Return each subtree's `first` and `last` preorder position (1-based), and the node count."""
    prefix_sums = totals_before(sizes, ["parent", "node"], before=col("size"))
    sibling_key = struct("parent").alias("family")
    base_offsets = prefix_sums.groupBy(sibling_key).agg(F.min("before").alias("eldest"))
    # Compute each node's offset from its parent. Its position is the sum of offsets from the root.
    nodes = attach(
        prefix_sums.select("*", sibling_key), base_offsets, ["family"], "inner"
    ).selectExpr("node", "size", "before - eldest + 1 AS first")
    for jump in jumps:
        nodes = materialize(nodes, "positions")
        increments = attach(
            jump, nodes.selectExpr("node AS up", "first AS gain"), ["up"], "inner"
        )
        nodes = nodes.join(increments, "node", "left").selectExpr(
            "node", "size", "first + coalesce(gain, 0) AS first"
        )
    subtrees = nodes.selectExpr("node", "first", "first + size - 1 AS last")
    return materialize_measured(subtrees, "subtrees", count("*"))


class _PositionBlocks(NamedTuple):
    """A partitioning of all positions into blocks of a fixed `size`."""

    size: int
    n_positions: int

    def of(self, intervals: DataFrame) -> DataFrame:
        """Add the `block` in which each interval begins."""
        return intervals.withColumn("block", expr(f"first DIV {self.size}"))


def _max_preceding_end(order: str, *partition_cols: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.max("last").over(window), lit(-1))


def _drop_nested_subtrees(
    reachable: DataFrame, blocks: _PositionBlocks
) -> tuple[DataFrame, int | None]:
    """Materialize each node's outermost subtrees and count the positions they cover.

    Each of a node's blocks is scanned independently; only its maximum end carries to later blocks.
    """
    df = blocks.of(reachable)
    if blocks.n_positions >= blocks.size:
        block_ends = df.groupBy("node", "block").agg(F.max("last").alias("last"))
        prior_ends = block_ends.withColumn(
            "carried", _max_preceding_end("block", "node")
        ).drop("last")
        df = df.join(prior_ends, ["node", "block"]).filter("last > carried")
    with_coverage = df.withColumn(
        "covered", _max_preceding_end("first", "node", "block")
    )
    outermost = with_coverage.filter("last > covered").select(reachable.columns)
    return materialize_measured(outermost, "reached", expr("sum(last - first + 1)"))


def _find_reachable_subtrees(
    links: DataFrame,
    subtrees: DataFrame,
    jumps: Sequence[DataFrame],
    blocks: _PositionBlocks,
) -> DataFrame:
    """Return the root (`top`) of each outermost subtree reachable from a `node`.

    Edges that leave a subtree are propagated up the forest, then self-joined until convergence.
    """
    roots = links.union(subtrees.select("node", "node")).toDF("node", "top")
    reachable, n_covered = _drop_nested_subtrees(
        attach(roots, subtrees, {"top": "node"}, "inner"), blocks
    )
    for jump in jumps:
        propagated = attach(reachable.filter("node != top"), jump, ["node"], "inner")
        propagated = propagated.select("up", "top", "first", "last").distinct()
        reachable, n_covered = _drop_nested_subtrees(
            reachable.union(propagated), blocks
        )
    prev_covered = None
    while n_covered != prev_covered:
        prev_covered = n_covered
        cross_edges = reachable.filter("node != top")
        first_hop = cross_edges.selectExpr("node", "top AS via")
        second_hop = cross_edges.withColumnRenamed("node", "via")
        two_hops = (
            salted_join(first_hop, second_hop, "via", spread_by="node")
            .drop("via")
            .distinct()
        )
        reachable, n_covered = _drop_nested_subtrees(reachable.union(two_hops), blocks)
    return reachable


def build_interval_labels(
    condensed: CondensedGraph, block_size: int = POSITIONS_PER_BLOCK
) -> IntervalLabels:
    """Build interval labels for every term of a condensed graph.

    A term's adjacent subtrees are merged into one interval if they begin in the same block.
    """
    sizes, jumps = _compute_subtree_sizes(_build_spanning_forest(condensed))
    subtrees, n_positions = _compute_subtree_intervals(sizes, jumps)
    blocks = _PositionBlocks(block_size, n_positions)
    positions = subtrees.selectExpr("node", "first AS position")
    starts_interval = (
        col("first") > _max_preceding_end("first", "node", "block") + 1
    ).cast("int")
    interval_id = F.sum("begins").over(
        Window.partitionBy("node", "block").orderBy("first")
    )
    intervals = (
        blocks.of(_find_reachable_subtrees(condensed.links, subtrees, jumps, blocks))
        .withColumn("begins", starts_interval)
        .withColumn("stretch", interval_id)
        .groupBy("node", "block", "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    intervals = attach(intervals, positions, ["node"], "inner").select(
        "position", "first", "last"
    )
    return IntervalLabels(
        attach(condensed.groups, positions, {"group_id": "node"}, "inner").select(
            "id", "position"
        ),
        materialize(intervals, "intervals"),
    )


def _with_position(
    rows: DataFrame,
    term_col: str,
    labels: IntervalLabels,
    name: str,
    how: str = "inner",
) -> DataFrame:
    return attach(rows, labels.positions.toDF("id", name), {term_col: "id"}, how)


def flag_subclass(
    rows: DataFrame,
    term_col: str,
    ancestor_col: str,
    labels: IntervalLabels,
    flag_col: str,
) -> DataFrame:
    """Add `flag_col`: whether `term_col` equals or descends from `ancestor_col`. Never null."""
    pairs = rows.select(
        col(term_col).alias("term"), col(ancestor_col).alias("of")
    ).distinct()
    positioned = _with_position(
        _with_position(pairs, "term", labels, "at"), "of", labels, "position"
    )
    intervals = salted_join(positioned, labels.intervals, "position", spread_by="at")
    matches = intervals.filter("at BETWEEN first AND last").select(
        "term", "of", lit(True).alias(flag_col)
    )
    flagged = attach(rows, matches, {term_col: "term", ancestor_col: "of"})
    return flagged.withColumn(
        flag_col, coalesce(flag_col, col(term_col) == col(ancestor_col), lit(False))
    )


def _prune_intervals(
    points: DataFrame, group_cols: Sequence[str], labels: IntervalLabels
) -> DataFrame:
    """Return each point's intervals, pruning most that contain no other point of the same group.

    An interval within a single bin needs a point in that bin. One that spans several bins is
    probed with its own point's bin, so it always passes the Bloom filter.
    """
    own_bin, first_bin, last_bin = (
        f"{column} DIV {POSITIONS_PER_BIN}" for column in ("position", "first", "last")
    )
    nontrivial = labels.intervals.filter("first != position OR last != position")
    intervals = salted_join(points, nontrivial, "position", spread_by=group_cols[-1])
    intervals = intervals.withColumn(
        "_bin", expr(f"if({first_bin} = {last_bin}, {first_bin}, {own_bin})")
    )
    return apply_bloom_filter(
        intervals, points.withColumn("_bin", expr(own_bin)), [*group_cols, "_bin"]
    )


def count_relatives(
    df: DataFrame, term_col: str, group_cols: Sequence[str], labels: IntervalLabels
) -> DataFrame:
    """Add counts of the broader and narrower terms in each row's group. Rows must be distinct.

    Terms in the same cycle count as neither. A sweep line over positions and interval endpoints
    uses running sums to count the intervals open at each position and the positions in each
    interval. This avoids a pairwise join of terms and spreads a large group across many tasks.
    """
    positioned = materialize(
        _with_position(df, term_col, labels, "position", "left"), "listed"
    )
    point_key = [*group_cols, "position"]
    points = positioned.filter("position IS NOT NULL").groupBy(point_key).count()
    endpoints = _prune_intervals(points, group_cols, labels).selectExpr(
        *point_key,
        "count",
        "stack(2, first, -1, if(position BETWEEN first AND last, count, 0L), last, 1, 0L)"
        " AS (at, side, own)",
    )
    events = endpoints.union(
        points.selectExpr(*point_key, "count", "position", "0", "0L")
    )
    running_totals = totals_before(
        materialize(events, "line"),
        [*group_cols, "at", "side", "position"],
        passed=expr("if(side = 0, count, 0)"),
        open=expr("-side * count"),
    )
    counts = running_totals.groupBy(point_key).agg(
        expr("sum(if(side = 0, open, -own)) AS n_broader"),
        expr("sum(side * passed - own) AS n_narrower"),
    )
    matched = attach(
        positioned.filter("position IS NOT NULL"), counts, point_key, "inner"
    )
    result = matched.unionByName(
        positioned.filter("position IS NULL"), allowMissingColumns=True
    )
    return result.fillna(0, ["n_broader", "n_narrower"]).drop("position")


def find_branch_treatments(
    indications: DataFrame, labels: IntervalLabels, diseases: DataFrame
) -> DataFrame:
    """For each of `diseases`, return the drugs treating it or a descendant, with an `n_diseases` count."""
    pairs = indications.select(*PAIR_KEY).distinct()
    positioned = materialize(
        _with_position(pairs, "disease_id", labels, "at", "left"), "indications"
    )
    roots = diseases.toDF("disease_id").distinct()
    intervals = attach(
        _with_position(roots, "disease_id", labels, "position"),
        labels.intervals,
        ["position"],
    )
    intervals = materialize(intervals.drop("position"), "spans")
    treatments = positioned.filter("at IS NOT NULL").select("at", "drug_id")
    matches = range_join(
        treatments.select("at").distinct(), "at", intervals, "first", "last"
    )
    matches = materialize(matches.select("at", "disease_id"), "hits")
    in_ontology = salted_join(treatments, matches, "at", spread_by="drug_id")
    not_in_ontology = attach(
        positioned.filter("at IS NULL"), roots, ["disease_id"], "left_semi"
    )
    grouped = in_ontology.unionByName(not_in_ontology).groupBy("disease_id", "drug_id")
    return grouped.agg(count("*").alias("n_diseases"))
