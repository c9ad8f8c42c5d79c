"""Connected components using union-find within tasks and graph contraction across tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from labelgraph.llm import arrays
from labelgraph.operators.joins import attach
from labelgraph.runtime import materialize, materialize_measured

LINKS_PER_TASK = 250_000


def union_find(a: np.ndarray, b: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """Return the nodes and their roots. A component's root is its node with the lowest hash."""
    endpoints = np.concatenate([a, b])
    _, first_idx, inverse = np.unique(
        arrays.draw(endpoints.view(np.uint64), seed),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_idx]
    parents = np.arange(len(first_idx))
    roots = inverse.reshape(2, -1)
    while (roots[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        roots = parents[roots]
    return [nodes, nodes[parents]]


def _build_spanning_forests(
    limit: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_forest(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        return pa.record_batch(union_find(a, b, seed), names=["node", "root"])

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield build_forest(buffer)
            buffer = []
    if buffer:
        yield build_forest(buffer)


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the component `root` of each `node` in `links` (`a, b`), ignoring self-loops.

    Each task merges a bounded number of links into trees. When a node appears in several trees,
    their roots are linked in the next pass. Roots are re-randomized in each pass, so chains shrink
    by a constant fraction every time, and a high-degree node's links are never collected into a
    single task.
    """
    root_mappings = []
    for seed in count():
        links, n_links = materialize_measured(
            links.filter("a != b"), "links", F.count("*")
        )
        if n_links == 0:
            break
        coalesced = links.coalesce(n_links // links_per_task + 1)
        trees = coalesced.mapInArrow(
            partial(_build_spanning_forests, links_per_task, seed),
            "node long, root long",
        )
        trees = materialize(trees, "trees")
        if n_links < links_per_task:
            root_mappings.append(trees)
            break
        min_roots = materialize(
            trees.groupBy("node").agg(F.min("root").alias("root")), "roots"
        )
        root_mappings.append(min_roots)
        root_pairs = attach(
            trees.toDF("node", "a"), min_roots.toDF("node", "b"), ["node"], "inner"
        )
        links = root_pairs.select("a", "b").distinct()
    roots = root_mappings.pop() if root_mappings else links.toDF("node", "root")
    for mapping in reversed(root_mappings):
        merged = attach(mapping, roots.toDF("root", "later"), ["root"])
        root = coalesce("later", "root").alias("root")
        roots = materialize(merged.select("node", root), "roots")
    return roots
