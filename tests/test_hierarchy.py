"""Edge-case tests for transitive closure, path enumeration and downfill."""

import random
from itertools import pairwise, product

import pytest

from labelgraph.operators import downfill, hierarchy, identifiers
from labelgraph.queries import hierarchy as jobs
from labelgraph.queries import hierarchy_sql
from labelgraph.sources.stored import MissingTableError
from tests.support import (
    assert_rows_equal,
    record_calls,
    column,
    make_df,
    run_sql,
    table,
)

pytestmark = pytest.mark.side_by_side


def links(spark, edges):
    return make_df(
        spark,
        "parent string, child string",
        *{(str(parent), str(child)) for parent, child in edges},
    )


def bfs_transitive_closure(edges):
    closure = []
    for start in {parent for parent, _ in edges}:
        visited, frontier, depth = {start}, {start}, 0
        while frontier:
            frontier, depth = {
                child for parent, child in edges if parent in frontier
            } - visited, depth + 1
            visited |= frontier
            closure += [(str(start), str(node), depth) for node in frontier]
    return closure


def test_closure_matches_breadth_first_search(spark):
    rng = random.Random(1)
    random_edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(70)]
    chain_edges = pairwise(range(100, 230))
    diamond_edges = [
        (f"{n}{a}", f"{n + 1}{b}") for n in range(40) for a, b in product("lr", "lr")
    ]
    edges = [*random_edges, *chain_edges, *diamond_edges]
    assert_rows_equal(
        hierarchy.descendants(links(spark, edges)), bfs_transitive_closure(edges)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, hierarchy.MAX_BROADCAST_BYTES])
def test_closure_respects_roots_and_fanout_limit(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(hierarchy, "MAX_BROADCAST_BYTES", broadcast_bytes)
    tree_df = links(spark, ["ab", "bc", "cd", "ce", "xy"])
    closure_df = hierarchy.descendants(
        tree_df, roots=make_df(spark, "id string", "a", "a", "c"), fanout_limit=2
    )
    assert_rows_equal(closure_df, [("a", "b", 1), ("a", "c", 2)])


@pytest.fixture
def stored_pairs(monkeypatch):
    """Capture the initial closure pairs and the pairs added by each iteration."""
    captured_dfs = []
    original_materialize = hierarchy.materialize_measured

    def materialize_and_capture(df, purpose, measure):
        materialized_df, metric_value = original_materialize(df, purpose, measure)
        captured_dfs.extend([materialized_df] if purpose == "closure" else [])
        return materialized_df, metric_value

    monkeypatch.setattr(hierarchy, "materialize_measured", materialize_and_capture)
    return captured_dfs


def test_rooted_closure_takes_few_iterations_and_materializes_only_root_pairs(
    spark, stored_pairs
):
    rng = random.Random(2)
    edges = [*((rng.randrange(30), rng.randrange(30)) for _ in range(60))]
    edges += pairwise(range(29, 130))
    closure_df = hierarchy.descendants(
        links(spark, edges), make_df(spark, "id string", "0", "29", "no")
    )
    assert_rows_equal(
        closure_df,
        [pair for pair in bfs_transitive_closure(edges) if pair[0] in ("0", "29")],
    )
    assert len(stored_pairs) == 1 + 7
    assert {ancestor for df in stored_pairs for ancestor in column(df, "ancestor")} <= {
        "0",
        "29",
    }


def test_audit_computes_closure_only_from_root(spark, stored_pairs):
    tree_edges = [(n // 2, n) for n in range(2, 32)]
    graph_df = links(
        spark, [*tree_edges, (9, "a"), "ab", "ba", "bc", "cx", "xy", "yx", "ss"]
    )
    audit_df = hierarchy.audit_ontology(
        table(spark, "ontology_nodes"), graph_df, root="1"
    )
    assert_rows_equal(
        audit_df.filter("on_cycle").select("id", "root_depth"),
        [("a", 4), ("b", 5), ("x", 7), ("y", 8), ("s", None)],
    )
    assert {ancestor for df in stored_pairs for ancestor in column(df, "ancestor")} == {
        "1"
    }


def test_jobs_reuse_saved_closure_only_if_ontology_and_fanout_limit_match(
    spark, awkward_dir, tiny_dir, out, monkeypatch
):
    jobs.disease_closure(spark, awkward_dir, out)
    with pytest.raises(MissingTableError, match="fanout_limit=100"):
        jobs.conflicting_pairs(spark, awkward_dir, closure_dir=out)
    with pytest.raises(MissingTableError, match="this ontology"):
        jobs.drugs_for_disease(spark, tiny_dir, closure_dir=out)
    jobs.disease_closure(spark, awkward_dir, out, fanout_limit=100)
    monkeypatch.delattr(hierarchy, "descendants")
    for job_name in ("drugs_for_disease", "downfill_edges"):
        expected = run_sql(awkward_dir, getattr(hierarchy_sql, job_name.upper()))
        assert_rows_equal(
            getattr(jobs, job_name)(spark, awkward_dir, closure_dir=out), expected
        )


def test_find_paths_returns_both_diamond_paths_and_terminates_on_cycles(spark):
    graph_df = links(spark, ["ab", "ac", "bd", "cd", "da", "dd"])
    paths_df = hierarchy.find_paths_from(
        make_df(spark, "id string", "a", "a"), graph_df
    )
    assert sorted(map("".join, column(paths_df, "path"))) == ["ab", "abd", "ac", "acd"]


def test_paths_allow_unlimited_fanout_and_continue_after_materialization(spark):
    depth = hierarchy.LINKS_PER_PASS
    graph_df = links(
        spark, [*pairwise(range(depth + 1)), *((0, leaf) for leaf in "abc")]
    )
    edges_df = make_df(spark, "drug_id string, disease_id string", ("A:1", "0"))
    nodes_df = table(spark, "ontology_nodes")
    paths_df = downfill.downfill_paths(edges_df, nodes_df, graph_df, fanout_limit=None)
    chain_paths = [">".join(map(str, range(end + 1))) for end in range(1, depth + 1)]
    assert sorted(column(paths_df, "id_path")) == [*chain_paths, "0>a", "0>b", "0>c"]


def test_class_at_fanout_limit_inherits_edges_but_does_not_propagate_them(spark):
    tree_edges = [
        ("top", "99"),
        ("top", "100"),
        *((n, f"{n}.{leaf}") for n in ("99", "100") for leaf in range(int(n))),
    ]
    edges = (
        (f"MONDO:{child}", hierarchy.SUBCLASS_OF, f"MONDO:{parent}")
        for parent, child in tree_edges
    )
    inheritance_df = downfill.inheritance(table(spark, "ontology_edges", *edges))
    nodes_df = table(spark, "ontology_nodes")
    schema = "drug_id string, disease_id string, drug_label string, n int"
    asserted_df = make_df(
        spark,
        schema,
        ("A:1", "MONDO:top", "second", 2),
        ("A:1", "MONDO:99", "first", 1),
    )
    downfilled_df = downfill.downfill(asserted_df, inheritance_df, nodes_df, ["n"])
    expected = [
        ("MONDO:top", "second", False),
        ("MONDO:99", "first", False),
        ("MONDO:100", "second", True),
    ]
    expected += [(f"MONDO:99.{leaf}", "first", True) for leaf in range(99)]
    assert_rows_equal(
        downfilled_df.select("disease_id", "drug_label", "inferred"), expected
    )
    assert downfill.downfill(
        downfilled_df, inheritance_df, nodes_df, ["n"]
    ).count() == len(expected)


def test_long_identifier_chains_resolve_to_canonical_id(spark):
    id_mappings = pairwise([*map(str, range(300)), "299"])
    resolved_df = identifiers.resolve_identifier_chains(
        table(
            spark,
            "equivalences",
            *((source, target, source) for source, target in id_mappings),
        )
    )
    assert_rows_equal(
        resolved_df, [(str(n), "ok", "299", "299", 299 - n) for n in range(300)]
    )


def test_late_iterations_join_only_extendable_pairs(spark, monkeypatch):
    monkeypatch.setattr(hierarchy, "MAX_BROADCAST_BYTES", 0)
    join_calls = record_calls(monkeypatch, hierarchy, "salted_join")
    edges = [*pairwise(range(7)), *(("hub", f"leaf {n}") for n in range(500))]
    assert_rows_equal(
        hierarchy.descendants(links(spark, edges)), bfs_transitive_closure(edges)
    )
    assert join_calls[-1][1].count() < 10
