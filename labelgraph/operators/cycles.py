"""Strongly connected components (SCCs) of the term graph, without a transitive closure.

A link to a term without children, or from one without parents, cannot be on a cycle. Pruning these
links removes most of a hierarchy. If the remainder is small, a single task searches it.

Otherwise each term gets a pseudorandom node ID, and label propagation finds the minimum ID among
its ancestors and among its descendants. Terms in the same SCC get the same pair of labels. If a
term's two labels are equal, it is assigned to the SCC of the node with that ID. Links between terms
with different label pairs cannot be on a cycle, and dropping them splits the graph into subgraphs.
Each small subgraph is searched by one task, and large ones are split again. No intermediate table
has more than two rows per link and term.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    xxhash64,
)

from labelgraph.operators.joins import attach, union_tables
from labelgraph.runtime import materialize, materialize_measured

LINKS_PER_TASK = 250_000
# Pruning continues while a pass retains at most this fraction of links, keeping total work linear.
LEFT_BY_A_USEFUL_PASS = 0.85
ENDS = ("parent", "child")
GROUP = ("group_id", "n_terms")


def with_endpoint_values(links: DataFrame, values: DataFrame, suffix: str) -> DataFrame:
    """Add `parent_<suffix>` and `child_<suffix>` from a two-column (term, value) lookup table."""
    for endpoint in ENDS:
        links = attach(
            links, values.toDF(endpoint, f"{endpoint}_{suffix}"), [endpoint], "inner"
        )
    return links


def _prune_acyclic_links(links: DataFrame, target_count: int) -> tuple[DataFrame, int]:
    """Prune links to a superset of those on a cycle, and return them with their count."""
    n_links = math.inf
    while True:
        endpoints = links.selectExpr(
            "stack(2, parent, true, child, false) AS (id, is_parent)"
        )
        roles = endpoints.groupBy("id").agg(
            expr("min(is_parent) != max(is_parent) AS is_inner")
        )
        internal_nodes = materialize(
            roles.filter("is_inner").select("id"), "inner-terms"
        )
        for endpoint in reversed(ENDS):
            links = attach(links, internal_nodes, {endpoint: "id"}, "left_semi")
        prev_count, (links, n_links) = n_links, materialize_measured(
            links, "peeled", count("*")
        )
        if not target_count < n_links <= LEFT_BY_A_USEFUL_PASS * prev_count:
            return links, n_links


def _least_numbers(links: DataFrame) -> DataFrame:
    """Return each `node`'s minimum ancestor (`above`) and descendant (`below`), including itself.

    Uses label propagation with pointer jumping: a node receives labels from its neighbors and from
    the node its current label points to. This speeds up convergence, so a chain of 100,000 links
    takes a few dozen iterations.
    """
    edges = links.selectExpr("stack(2, true, parent, child, false, child, parent)")
    edges = edges.toDF("downwards", "source", "node")
    messages = edges.selectExpr(
        "downwards", "stack(2, node, least(source, node), source, source)"
    )
    messages = messages.toDF("downwards", "node", "least")
    prev_checksum = None
    while True:
        labels, checksum = materialize_measured(
            messages.groupBy("downwards", "node").agg(F.min("least").alias("least")),
            "least-numbers",
            F.sum(col("least").cast("decimal(38, 0)")),
        )
        if checksum == prev_checksum:
            break
        with_shortcuts = edges.union(labels.select("downwards", "least", "node"))
        sources = labels.withColumnRenamed("node", "source")
        messages = attach(with_shortcuts, sources, ["downwards", "source"], "inner")
        prev_checksum = checksum
    return labels.groupBy("node").agg(
        max_by("least", "downwards").alias("above"),
        min_by("least", "downwards").alias("below"),
    )


def find_strong_components(
    links: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Yield `(node, root)` for each node of a multi-node SCC, using Gabow's path-based search."""
    children = defaultdict(list)
    for parent, child in links:
        children[parent].append(child)
    stack_index, stack, boundaries = {}, [], []
    path = [(None, iter(list(children)))]
    while path:
        node, remaining_children = path[-1]
        for child in remaining_children:
            if child not in stack_index:
                stack_index[child] = len(stack)
                boundaries.append(len(stack))
                stack.append(child)
                path.append((child, iter(children[child])))
                break
            while (
                stack_index[child] is not None and boundaries[-1] > stack_index[child]
            ):
                boundaries.pop()
        else:
            path.pop()
            if path and boundaries[-1] == stack_index[node]:
                component, stack[stack_index[node] :] = stack[boundaries.pop() :], []
                stack_index.update(dict.fromkeys(component))
                yield from (
                    (member, node) for member in component if len(component) > 1
                )


def _find_components_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    subgraphs = (links for _, links in groupby(rows, lambda row: row[0]))
    members = (
        member
        for links in subgraphs
        for member in find_strong_components(row[1:] for row in links)
    )
    for chunk in batched(members, 10_000):
        yield pa.record_batch(list(zip(*chunk)), names=["node", "root"])


def _find_roots_per_partition(links: DataFrame) -> DataFrame:
    partitioned = (
        links.select("part", *ENDS).repartition("part").sortWithinPartitions("part")
    )
    return partitioned.mapInArrow(_find_components_in_batches, "node long, root long")


def _find_component_roots(links: DataFrame, links_per_task: int) -> DataFrame:
    """Map each `node` to the `root` of its SCC. Single-node components may be omitted."""
    root_dfs = []
    while True:
        labels = materialize(_least_numbers(links), "numbers")
        root_dfs.append(
            labels.filter("above = below").selectExpr("node", "above AS root")
        )
        subgraph_ids = labels.filter("above != below").select(
            "node", xxhash64("above", "below")
        )
        inner_links = with_endpoint_values(links, subgraph_ids, "part").filter(
            "parent_part = child_part"
        )
        inner_links = inner_links.selectExpr("parent_part AS part", *ENDS)
        with_sizes, max_size = materialize_measured(
            attach(inner_links, inner_links.groupBy("part").count(), ["part"], "inner"),
            "parts",
            F.max("count"),
        )
        fits_in_task = col("count") <= links_per_task
        root_dfs.append(_find_roots_per_partition(with_sizes.filter(fits_in_task)))
        if (max_size or 0) <= links_per_task:
            return union_tables(root_dfs)
        links = with_sizes.filter(~fits_in_task).select(*ENDS)


def _get_distinct_terms(links: DataFrame) -> DataFrame:
    return links.select(explode(array(*ENDS)).alias("id")).distinct()


def _find_multi_term_components(links: DataFrame, links_per_task: int) -> DataFrame:
    """Return the `term_groups` rows for components with more than one term."""
    links, n_links = _prune_acyclic_links(
        links.filter("parent != child").select(*ENDS), links_per_task
    )
    # xxhash64 is a bijection on longs, so node IDs are pseudorandomly ordered but still unique.
    node_id = xxhash64(monotonically_increasing_id())
    terms = materialize(_get_distinct_terms(links).withColumn("node", node_id), "terms")
    node_links = (
        with_endpoint_values(links, terms, "node")
        .select("parent_node", "child_node")
        .toDF(*ENDS)
    )
    if n_links <= links_per_task:
        roots = _find_roots_per_partition(node_links.withColumn("part", lit(0)))
    else:
        roots = _find_component_roots(materialize(node_links, "links"), links_per_task)
    term_roots = terms.join(roots, "node", "left")
    term_roots = materialize(
        term_roots.select("id", coalesce("root", "node").alias("root")), "roots"
    )
    components = (
        term_roots.groupBy("root").agg(F.min("id"), count("*")).toDF("root", *GROUP)
    )
    return attach(term_roots, components.filter("n_terms > 1"), ["root"], "inner").drop(
        "root"
    )


def term_groups(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return each term `id` with its SCC's minimum ID (`group_id`) and size (`n_terms`)."""
    terms = _get_distinct_terms(links).join(
        _find_multi_term_components(links, links_per_task), "id", "left"
    )
    return terms.withColumn("group_id", coalesce("group_id", "id")).fillna(1, "n_terms")


def find_terms_on_cycles(links: DataFrame) -> DataFrame:
    """Return the `id` of every term on a cycle, including self-loops. May contain duplicates."""
    cyclic_terms = _find_multi_term_components(links, LINKS_PER_TASK).select("id")
    return cyclic_terms.union(links.filter("parent = child").select("parent"))


class CondensedGraph(NamedTuple):
    """A condensation DAG: a graph's `term_groups` and the distinct links between them."""

    groups: DataFrame
    links: DataFrame


def condense(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> CondensedGraph:
    """Collapse each SCC into one node and count its `n_inner_links`. Links must be distinct."""
    groups = materialize(term_groups(links, links_per_task), "groups")
    group_links = with_endpoint_values(links, groups.select("id", "group_id"), "group")
    link_counts = (
        group_links.groupBy("parent_group", "child_group")
        .count()
        .toDF(*ENDS, "n_inner_links")
    )
    link_counts = materialize(link_counts, "group-links")
    inner_counts = link_counts.filter("parent = child").drop("child")
    return CondensedGraph(
        attach(groups, inner_counts, {"group_id": "parent"}).fillna(0, "n_inner_links"),
        link_counts.filter("parent != child").select(*ENDS),
    )


def with_parent_groups(condensed: CondensedGraph) -> DataFrame:
    """Return each term with the sorted `parent_groups` of its component."""
    parents = sort_array(collect_list("parent")).alias("parent_groups")
    parents_by_group = condensed.links.groupBy("child").agg(parents)
    terms = attach(condensed.groups, parents_by_group, {"group_id": "child"})
    return terms.withColumn("parent_groups", coalesce("parent_groups", array()))
