"""Disease ontology operators: subclass links, transitive closure and path enumeration.

Terms may have multiple parents, and links may form cycles. Traversal depth is unbounded.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lit,
    octet_length,
    struct,
    when,
)

from labelgraph.operators.cycles import find_terms_on_cycles
from labelgraph.operators.joins import (
    attach,
    salted_join,
    apply_bloom_filter,
    union_tables,
)
from labelgraph.runtime import materialize, materialize_measured, side_by_side
from labelgraph.schemas import PAIR_KEY

SUBCLASS_OF = "biolink:subclass_of"
DISEASE_CATEGORY = "biolink:Disease"
NAMESPACE = "MONDO"
ROOT = "MONDO:0000001"

# A class with at least this many direct subclasses is too broad to propagate its treatments.
BROAD_CLASS_CHILDREN = 100

LINKS_PER_PASS = 12
# Most terms are not an endpoint of a jump this long, so Bloom filtering becomes selective.
LONG_JUMP = 4
MAX_BROADCAST_BYTES = 4 << 20


def subclass_links(edges: DataFrame) -> DataFrame:
    """Return the distinct `parent, child` links between terms of the disease ontology."""
    in_namespace = col("subject").contains(NAMESPACE) & col("object").contains(
        NAMESPACE
    )
    links = edges.filter((col("predicate") == SUBCLASS_OF) & in_namespace)
    return links.selectExpr("object AS parent", "subject AS child").distinct()


def get_disease_terms(nodes: DataFrame) -> DataFrame:
    """Return the `id` and `name` of the nodes in the disease category."""
    return nodes.filter(col("category") == DISEASE_CATEGORY).select("id", "name")


def with_term_name(
    rows: DataFrame, column: str, nodes: DataFrame, name: str
) -> DataFrame:
    """Add the name of the disease in `column` as `name`; null if it is undeclared or unnamed."""
    return attach(rows, get_disease_terms(nodes).toDF("id", name), {column: "id"})


def count_children(links: DataFrame) -> DataFrame:
    """Count the direct children of each parent as `n_children`."""
    return links.groupBy("parent").agg(count("*").alias("n_children"))


def drop_broad_terms(
    rows: DataFrame, column: str, links: DataFrame, fanout_limit: int | None
) -> DataFrame:
    """Drop rows whose term in `column` has `fanout_limit` or more children, if a limit is set."""
    if fanout_limit is None:
        return rows
    broad_terms = (
        count_children(links)
        .filter(col("n_children") >= fanout_limit)
        .toDF("parent", "_broad")
    )
    return (
        attach(rows, broad_terms, {column: "parent"})
        .filter("_broad IS NULL")
        .drop("_broad")
    )


def build_subclass_graph(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the subclass links with parent and child names and the parent's child count."""
    links = subclass_links(edges)
    named_links = with_term_name(links, "parent", nodes, "parent_name")
    named_links = with_term_name(named_links, "child", nodes, "child_name")
    return attach(named_links, count_children(links), ["parent"])


class _ClosurePairs(NamedTuple):
    """Materialized `ancestor, descendant, depth` rows, their maximum depth and total id bytes."""

    rows: DataFrame
    deepest: int | None
    n_bytes: int


def _materialize_pairs(pairs: DataFrame, purpose: str) -> _ClosurePairs:
    id_bytes = F.sum(octet_length("ancestor") + octet_length("descendant"))
    rows, (max_depth, n_bytes) = materialize_measured(
        pairs, purpose, struct(F.max("depth"), id_bytes)
    )
    return _ClosurePairs(rows, max_depth, n_bytes or 0)


def _extend_pairs(pairs: _ClosurePairs, jumps: _ClosurePairs) -> DataFrame:
    """Extend each pair by every jump from its descendant, broadcasting or salting to avoid skew."""
    prefixes = pairs.rows.toDF("ancestor", "via", "before")
    suffixes = jumps.rows.toDF("via", "descendant", "after")
    if pairs.n_bytes <= MAX_BROADCAST_BYTES:
        joined = suffixes.join(broadcast(prefixes), "via")
    else:
        joined = salted_join(suffixes, prefixes, "via", spread_by="descendant")
    return joined.selectExpr("ancestor", "descendant", "before + after AS depth")


def _find_new_pairs(found: _ClosurePairs, jumps: _ClosurePairs) -> _ClosurePairs:
    """Return the pairs that become reachable with one more jump."""
    known = extendable = found.rows
    if found.n_bytes > MAX_BROADCAST_BYTES and found.deepest >= LONG_JUMP:
        known = apply_bloom_filter(known, jumps.rows, ["descendant"])
        extendable = apply_bloom_filter(
            extendable, jumps.rows, {"descendant": "ancestor"}
        )
    paths = known.union(_extend_pairs(found._replace(rows=extendable), jumps))
    shortest = paths.groupBy("ancestor", "descendant").agg(
        F.min("depth").alias("depth")
    )
    return _materialize_pairs(shortest.filter(col("depth") > found.deepest), "closure")


def _double_jumps(jumps: _ClosurePairs) -> _ClosurePairs:
    return _materialize_pairs(_extend_pairs(jumps, jumps).distinct(), "jumps")


def closure(links: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Compute the transitive closure as `ancestor, descendant` pairs with their minimum `depth`.

    Uses path doubling: once all distances up to n are known, any longer shortest path of up to 2n
    links is a known pair plus a jump of exactly n links. Each iteration doubles the covered depth
    and writes only the new pairs. A term on a cycle is its own ancestor.

    If the single-column table `roots` is given, only pairs starting at those terms are computed,
    in addition to the jumps. A term has roughly as many jumps as it has parents.
    """
    direct_pairs = links.selectExpr(
        "parent AS ancestor", "child AS descendant", "1 AS depth"
    )
    found = jumps = _materialize_pairs(direct_pairs, "jumps")
    if roots is not None:
        root_ids = roots.toDF("ancestor").distinct()
        found = _materialize_pairs(
            attach(jumps.rows, root_ids, ["ancestor"], "left_semi"), "closure"
        )
    covered_depth = 1
    while found.deepest == covered_depth:
        covered_depth *= 2
        if roots is None:
            new_pairs = _find_new_pairs(found, jumps)
            jumps = new_pairs._replace(
                rows=new_pairs.rows.filter(col("depth") == covered_depth)
            )
        else:
            jobs = partial(_find_new_pairs, found, jumps), partial(_double_jumps, jumps)
            new_pairs, jumps = side_by_side(links.sparkSession, *jobs)
        found = _ClosurePairs(
            found.rows.union(new_pairs.rows),
            new_pairs.deepest,
            found.n_bytes + new_pairs.n_bytes,
        )
    return found.rows


def descendants(
    links: DataFrame, roots: DataFrame | None = None, fanout_limit: int | None = None
) -> DataFrame:
    """Return all `ancestor, descendant` pairs with their minimum `depth`, excluding self-pairs.

    The single-column table `roots` restricts the computation to those ancestors. A term with
    `fanout_limit` or more children can appear as a descendant, but traversal stops there.
    """
    traversable_links = drop_broad_terms(links, "parent", links, fanout_limit)
    return closure(traversable_links, roots).filter("ancestor != descendant")


def find_paths_from(start_terms: DataFrame, links: DataFrame) -> DataFrame:
    """Enumerate every simple `path` (no repeated terms) of one or more links from `start_terms`.

    `start_terms` has one column. If `links` has a `step` column, `steps` collects its values along
    the path. Only paths that are returned are built, several links per materialized iteration.
    """
    # A sentinel link with a null child lets a path end at any parent. A completed path is no
    # longer `open` and never matches again, so one chain of outer joins yields all path lengths.
    sentinel_links = links.select("parent").distinct()
    transitions = materialize(
        union_tables([links, sentinel_links]).withColumn("open", lit(True)), "moves"
    )
    array_columns = (
        {"path": "child", "steps": "step"}
        if "step" in links.columns
        else {"path": "child"}
    )
    append_exprs = [
        f"if(child IS NULL, {array}, array_append({array}, {value})) AS {array}"
        for array, value in array_columns.items()
    ]
    paths = (
        start_terms.toDF("last")
        .distinct()
        .selectExpr("last", "true AS open", "array(last) AS path", "array() AS steps")
    )
    completed, any_open = [], True
    while any_open:
        for _ in range(LINKS_PER_PASS):
            paths = (
                attach(paths, transitions, {"last": "parent", "open": "open"})
                .filter("child IS NULL OR NOT array_contains(path, child)")
                .selectExpr(
                    "coalesce(child, last) AS last",
                    "child IS NOT NULL AS open",
                    *append_exprs,
                )
            )
        materialized, any_open = materialize_measured(paths, "paths", bool_or("open"))
        completed.append(materialized.filter("NOT open AND size(path) > 1"))
        paths = materialized.filter("open")
    return union_tables(completed).select(*array_columns)


def with_ancestors(pairs: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Expand each row to one per `ancestor` of its disease, including the disease at `depth` 0."""
    self_pairs = pairs.withColumns({"ancestor": col("disease_id"), "depth": lit(0)})
    return self_pairs.unionByName(
        attach(pairs, ancestry, {"disease_id": "descendant"}, "inner")
    )


def drugs_for_disease(
    indications: DataFrame, ancestry: DataFrame, diseases: DataFrame
) -> DataFrame:
    """Return the drugs indicated for each of the `diseases` or any of its subclasses."""
    rolled_up = with_ancestors(indications.select(*PAIR_KEY).distinct(), ancestry)
    matched = attach(
        rolled_up, diseases.toDF("ancestor").distinct(), ["ancestor"], "left_semi"
    )
    return matched.groupBy(col("ancestor").alias("disease_id"), "drug_id").agg(
        count("*").alias("n_diseases"), F.min("depth").alias("depth")
    )


def compute_branch_coverage(
    indications: DataFrame, links: DataFrame, ancestry: DataFrame
) -> DataFrame:
    """Compute the branch size and treatment coverage of each non-leaf term."""
    pairs = indications.select(*PAIR_KEY).distinct()
    rows_by_metric = {
        "n_links": links.selectExpr("parent AS ancestor"),
        "n_below": ancestry,
        "n_treated": with_ancestors(pairs.select("disease_id").distinct(), ancestry),
        "n_drugs": with_ancestors(pairs, ancestry)
        .select("ancestor", "drug_id")
        .distinct(),
    }
    tagged_rows = union_tables(
        rows.select("ancestor", lit(metric).alias("tally"))
        for metric, rows in rows_by_metric.items()
    )
    branch_counts = tagged_rows.groupBy("ancestor").agg(
        *(count_if(col("tally") == metric).alias(metric) for metric in rows_by_metric)
    )
    return branch_counts.filter("n_links > 0").selectExpr(
        "ancestor AS disease_id",
        "n_below + 1 AS n_diseases",
        "n_treated",
        "n_drugs",
        "n_treated / (n_below + 1) AS treated_share",
    )


def audit_ontology(
    nodes: DataFrame,
    links: DataFrame,
    root: str = ROOT,
    fanout_limit: int = BROAD_CLASS_CHILDREN,
) -> DataFrame:
    """Report whether each term is declared, blocks downfill, is below the root or is on a cycle."""
    spark = links.sparkSession
    root_descendants, cyclic_terms = side_by_side(
        spark,
        lambda: closure(links, links.filter(col("parent") == root).select("parent")),
        lambda: find_terms_on_cycles(links),
    )
    facts = union_tables(
        [
            get_disease_terms(nodes).selectExpr("id", "'declared' AS fact"),
            links.selectExpr(
                "stack(2, child, 'has_parent', parent, 'has_child') AS (id, fact)"
            ),
            cyclic_terms.selectExpr("id", "'on_cycle' AS fact"),
            root_descendants.selectExpr(
                "descendant AS id", "'below_root' AS fact", "depth"
            ),
        ]
    )
    fact = col("fact")
    n_children = count_if(fact == "has_child")
    return facts.groupBy("id").agg(
        bool_or(fact == "declared").alias("declared"),
        count_if(fact == "has_parent").alias("n_parents"),
        n_children.alias("n_children"),
        (n_children >= fanout_limit).alias("blocks_downfill"),
        when(col("id") == root, 0).otherwise(F.min("depth")).alias("root_depth"),
        bool_or(fact == "on_cycle").alias("on_cycle"),
    )
