"""Tests for strongly connected components (SCCs), interval labels and closure updates.

Results are compared with a reference breadth-first search of the graph.
"""

import random
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, left, lit, nullif, struct

from labelgraph.operators import closure_updates, cycles, hierarchy, reachability
from labelgraph.operators.joins import range_join
from labelgraph.operators.ordering import totals_before
from labelgraph.plans.ontology import SavedOntology
from labelgraph.queries import hierarchy as jobs
from labelgraph.queries import hierarchy_sql
from labelgraph.sources import stored
from tests.support import (
    NEW_YEAR,
    assert_rows_equal,
    to_row_multiset,
    record_calls,
    column,
    make_df,
    run_sql,
    settings,
    table,
    write_tables,
)
from tests.test_hierarchy import bfs_transitive_closure, links

pytestmark = pytest.mark.side_by_side

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_reachability(edges):
    """Map each term, as a string, to the set of terms reachable from it, including itself."""
    reachable = {str(term): {str(term)} for edge in edges for term in edge}
    for ancestor, descendant, _ in bfs_transitive_closure(edges):
        reachable[ancestor].add(descendant)
    return reachable


def find_strongly_connected_components(edges):
    reachable = compute_reachability(edges)
    return {
        term: {other for other in reachable[term] if term in reachable[other]}
        for term in reachable
    }


def generate_cyclic_graph(seed, n_terms=120):
    """Generate random edges, mostly short forward hops, plus a diamond chain and a cycle."""
    rng = random.Random(seed)
    node_ids = random.Random(seed).sample(range(1000), n_terms + 20)
    starts = (rng.randrange(4, n_terms) for _ in range(2 * n_terms))
    edges = [
        (node_ids[start], node_ids[start + rng.randint(-4, 12)]) for start in starts
    ]
    diamond_edges = [
        (f"{n}{a}", f"{n + 1}{b}") for n in range(9) for a, b in product("lr", "lr")
    ]
    return [*edges, *diamond_edges, *pairwise("éZ😀￮é")]


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), max_size=25))
def test_local_scc_search_matches_reference(edges):
    components = defaultdict(set)
    for node, root in cycles.find_strong_components(edges):
        components[root].add(str(node))
    expected = {
        frozenset(scc)
        for scc in find_strongly_connected_components(edges).values()
        if len(scc) > 1
    }
    assert set(map(frozenset, components.values())) == expected


def test_finds_sccs_when_most_subgraphs_exceed_task_edge_limit(spark):
    edges = generate_cyclic_graph(1)
    expected = [
        (term, min(scc), len(scc))
        for term, scc in find_strongly_connected_components(edges).items()
    ]
    assert len({row[1] for row in expected if row[2] > 1}) > 3
    assert_rows_equal(
        cycles.term_groups(links(spark, edges), links_per_task=3), expected
    )


def test_scc_search_bounds_iterations_and_rows_for_long_chain_and_cycle(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = cycles.materialize_measured

    def materialize_and_record_count(df, purpose, metric):
        materialized_df, (n_rows, value) = original_materialize(
            df, purpose, struct(count("*"), metric)
        )
        row_counts.append(n_rows)
        return materialized_df, value

    monkeypatch.setattr(cycles, "materialize_measured", materialize_and_record_count)
    chain_df = spark.range(2999).selectExpr(
        "'c' || id AS parent", "'c' || (id + 1) AS child"
    )
    cycle_df = spark.range(3000).selectExpr("'r' || id", "'r' || (id + 1) % 3000")
    components_df = cycles.term_groups(chain_df.union(cycle_df))
    assert_rows_equal(
        components_df.groupBy(nullif("group_id", "id"), "n_terms").count(),
        [(None, 1, 3000), (None, 3000, 1), ("r0", 3000, 2999)],
    )
    assert max(row_counts) <= 2 * 6000 and len(row_counts) < 50


def test_interval_label_subclass_flags_and_relative_counts_match_reference(spark):
    edges = generate_cyclic_graph(2)
    reachable = compute_reachability(edges) | {"outside": {"outside"}}
    labels = reachability.build_interval_labels(cycles.condense(links(spark, edges)))
    term_pairs = [*product([*reachable, None], repeat=2)]
    term_pairs_df = make_df(spark, "a string, b string", *term_pairs)
    assert_rows_equal(
        reachability.flag_subclass(term_pairs_df, "a", "b", labels, "is_below"),
        [(a, b, a in reachable.get(b, ())) for a, b in term_pairs],
    )
    assert labels.intervals.count() < sum(map(len, reachable.values())) / 3

    rng = random.Random(0)
    terms_by_drug = {
        drug: rng.sample(list(reachable), min(3**drug, len(reachable)))
        for drug in range(6)
    }
    expected = [
        (drug, term)
        + (
            sum(
                term in reachable[other] and other not in reachable[term]
                for other in terms
            ),
        )
        + (
            sum(
                other in reachable[term] and term not in reachable[other]
                for other in terms
            ),
        )
        for drug, terms in terms_by_drug.items()
        for term in terms
    ]
    drug_terms_df = make_df(
        spark, "drug int, term string", *(row[:2] for row in expected)
    )
    with settings(spark, NO_COALESCING):
        assert_rows_equal(
            reachability.count_relatives(drug_terms_df, "term", ["drug"], labels),
            expected,
        )


def test_chain_with_shortcuts_from_root_has_one_interval_per_term(spark):
    terms_df = spark.range(500).selectExpr("string(id) AS id", "string(id) AS group_id")
    edges_df = links(spark, [*pairwise(range(500)), *((0, n) for n in range(2, 500))])
    labels = reachability.build_interval_labels(
        cycles.CondensedGraph(terms_df, edges_df)
    )
    assert_rows_equal(labels.intervals, [(n, n, 500) for n in range(1, 501)])


def test_hub_intervals_merged_in_blocks_cover_exactly_its_subclasses(spark):
    edges = [(str(parent), str(child)) for parent, child in generate_cyclic_graph(4)]
    edges += [("hub", child) for child in sorted({child for _, child in edges})[::3]]
    labels = reachability.build_interval_labels(
        cycles.condense(links(spark, edges)), block_size=7
    )
    ancestors_df = labels.positions.toDF("above", "position")
    descendants_df = labels.positions.toDF("below", "at")
    covered_df = labels.intervals.selectExpr(
        "position", "explode(sequence(first, last)) AS at"
    )
    assert_rows_equal(
        covered_df.join(ancestors_df, "position")
        .join(descendants_df, "at")
        .select("above", "below"),
        [
            (term, other)
            for term, reachable in compute_reachability(edges).items()
            for other in reachable
        ],
    )


def test_range_join_and_running_totals_match_reference(spark):
    rng = random.Random(3)
    starts = (rng.randint(-300, 300) for _ in range(150))
    ranges = [
        (start, start + rng.choice([-1, 0, 3, 4, 63, 64, 10**12])) for start in starts
    ]
    points_df = spark.range(-200, 200, 3)
    points = range(-200, 200, 3)
    with settings(spark, NO_COALESCING):
        joined_df = range_join(
            points_df, "id", make_df(spark, "a long, b long", *ranges), "a", "b"
        )
        assert_rows_equal(
            joined_df, [(n, a, b) for n in points for a, b in ranges if a <= n <= b]
        )
        totals_df = totals_before(points_df, [desc("id")], total=col("id"))
        assert_rows_equal(totals_df, [(n, sum(range(n + 3, 200, 3))) for n in points])
    assert "NestedLoop" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_jobs_reuse_saved_sccs_only_for_matching_ontology(
    spark, awkward_dir, tiny_dir, out, monkeypatch
):
    jobs.condense_ontology(spark, awkward_dir, out)
    monkeypatch.delattr(cycles, "condense")
    with pytest.raises(stored.MissingTableError, match="this ontology"):
        jobs.most_specific_pairs(spark, tiny_dir, groups_dir=out)
    expected = run_sql(awkward_dir, hierarchy_sql.MOST_SPECIFIC_PAIRS)
    assert_rows_equal(
        jobs.most_specific_pairs(spark, awkward_dir, groups_dir=out), expected
    )


def test_incremental_closure_matches_full_recompute_and_traverses_only_affected_edges(
    spark, monkeypatch
):
    edges = sorted(
        {(str(parent), str(child)) for parent, child in generate_cyclic_graph(4)}
    )
    random.Random(4).shuffle(edges)
    old_edges, new_edges = edges[4:], edges[:-4]
    closure_inputs = []
    original_closure = hierarchy.closure
    monkeypatch.setattr(
        hierarchy,
        "closure",
        lambda df: closure_inputs.append(df) or original_closure(df),
    )
    old_closure_df = make_df(
        spark,
        "ancestor string, descendant string, depth int",
        *bfs_transitive_closure(old_edges),
    )
    update = closure_updates.update_closure(
        old_closure_df, links(spark, old_edges), links(spark, new_edges)
    )
    assert_rows_equal(update.rows, bfs_transitive_closure(new_edges))

    old_depths, new_depths = (
        {row[:2]: row[2] for row in bfs_transitive_closure(edge_list)}
        for edge_list in (old_edges, new_edges)
    )
    change_kinds = {
        (False, True): "added",
        (True, False): "removed",
        (True, True): "moved",
    }
    expected_changes = [
        (
            *pair,
            change_kinds[pair in old_depths, pair in new_depths],
            old_depths.get(pair),
            new_depths.get(pair),
        )
        for pair in old_depths | new_depths
        if old_depths.get(pair) != new_depths.get(pair)
    ]
    assert {change[2] for change in expected_changes} == set(change_kinds.values())
    assert_rows_equal(update.changes, expected_changes)
    changed_parents = {parent for parent, _ in edges[:4] + edges[-4:]}
    affected = changed_parents | {
        ancestor for ancestor, term in old_depths if term in changed_parents
    }
    reused = {ancestor for ancestor, _ in old_depths} - affected
    assert_rows_equal(update.report, [(4, 4, len(reused), len(affected))])
    assert (
        len(reused) > 20
        and {parent for parent, _ in to_row_multiset(closure_inputs[0])} <= affected
    )


def test_ontology_update_reapplies_descendant_limit_and_recovers_from_interruption(
    spark, tmp_path, out, monkeypatch
):
    def write_ontology_version(name, pairs):
        edges = [
            (f"MONDO:{child}", hierarchy.SUBCLASS_OF, f"MONDO:{parent}")
            for parent, child in pairs
        ]
        rows = [
            (
                row_id,
                source,
                "indication",
                None,
                "A:1",
                f"via {term}",
                None,
                f"MONDO:{term}",
            )
            + (None, None, NEW_YEAR)
            for row_id, (source, term) in enumerate(
                zip(["EMA", "FDA", "FDA", "FDA", "FDA"], "abxye")
            )
        ]
        nodes = [(f"MONDO:{term}", hierarchy.DISEASE_CATEGORY, name) for term in "cf"]
        tables = {"ontology_edges": edges, "ontology_nodes": nodes, "linked_rows": rows}
        return write_tables(tmp_path / name, **tables)

    def assert_saved_ontology_matches(data_dir):
        downfilled_df = saved_ontology.read("downfilled")
        expected = run_sql(data_dir, hierarchy_sql.DOWNFILL_EDGES)
        assert_rows_equal(downfilled_df.select(expected.column_names), expected)
        assert_rows_equal(
            saved_ontology.read("closure"),
            run_sql(data_dir, hierarchy_sql.DISEASE_CLOSURE),
        )

    shared_edges = [
        "ac",
        "af",
        "cd",
        "dc",
        *((root, f"{root}{n}") for root in "xy" for n in range(99)),
    ]
    old_dir = write_ontology_version("old", [*shared_edges, "bc", "xx"])
    new_dir = write_ontology_version("new", [*shared_edges, "de", "yy"])
    saved_ontology = SavedOntology(spark, f"{out}/ontology")
    jobs.save_ontology(spark, old_dir, out)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(stored, "mark_finished")
        jobs.update_ontology(spark, new_dir, out)
    assert_saved_ontology_matches(old_dir)

    changes_df = jobs.update_ontology(spark, new_dir, out).filter("asset != 'closure'")
    assert_rows_equal(
        changes_df.groupBy(left("disease_id", lit(7)), "change_kind").count(),
        [("MONDO:x", "added", 99), ("MONDO:y", "removed", 99)],
    )
    assert_saved_ontology_matches(new_dir)
    version_paths = set(Path(out, "ontology").iterdir())
    assert jobs.update_ontology(spark, new_dir, out).isEmpty()
    assert set(Path(out, "ontology").iterdir()) == version_paths


def test_trimming_reduces_hierarchy_to_its_cycles(spark, monkeypatch):
    monkeypatch.delattr(cycles, "_least_numbers")
    edges = [*((n // 4, n) for n in range(1, 1000)), (21, 5), (7, 7)]
    expected = [
        (term, min(scc), len(scc))
        for term, scc in find_strongly_connected_components(edges).items()
    ]
    assert_rows_equal(
        cycles.term_groups(links(spark, edges), links_per_task=100), expected
    )


def test_cycle_exceeding_task_edge_limit_is_found_in_few_iterations(spark, monkeypatch):
    materialize_calls = record_calls(monkeypatch, cycles, "materialize_measured")
    cycle_df = spark.range(3000).selectExpr(
        "'r' || id AS parent", "'r' || (id + 1) % 3000 AS child"
    )
    components_df = cycles.term_groups(cycle_df, links_per_task=100)
    assert (
        to_row_multiset(components_df.drop("id")) == {("r0", 3000): 3000}
        and len(materialize_calls) < 50
    )


def test_count_relatives_prunes_intervals_without_input_terms(spark, monkeypatch):
    positions_df = spark.range(10_000).selectExpr("string(id) AS id", "id AS position")
    self_intervals_df = positions_df.selectExpr(
        "position", "position AS first", "position AS last"
    )
    hub_intervals_df = spark.range(100, 10_000, 100).selectExpr("0L", "id", "id")
    running_total_calls = record_calls(monkeypatch, reachability, "totals_before")
    drug_terms_df = make_df(
        spark, "drug int, term string", (1, "0"), (1, "500"), (1, "501")
    )
    labels = reachability.IntervalLabels(
        positions_df, self_intervals_df.union(hub_intervals_df)
    )
    counts_df = reachability.count_relatives(drug_terms_df, "term", ["drug"], labels)
    assert_rows_equal(counts_df, [(1, "0", 0, 1), (1, "500", 1, 0), (1, "501", 0, 0)])
    assert running_total_calls[0][0].count() < 10


def test_ontology_update_labels_only_new_and_renamed_pairs(spark, out, monkeypatch):
    def make_ontology(children, **name_overrides):
        nodes = (
            (
                f"MONDO:{term}",
                hierarchy.DISEASE_CATEGORY,
                name_overrides.get(term, term),
            )
            for term in "bcde"
        )
        edges = (
            (f"MONDO:{child}", hierarchy.SUBCLASS_OF, "MONDO:a") for child in children
        )
        return table(spark, "ontology_nodes", *nodes), table(
            spark, "ontology_edges", *edges
        )

    row = (
        1,
        "FDA",
        "indication",
        None,
        "A:1",
        "a",
        None,
        "MONDO:a",
        None,
        None,
        NEW_YEAR,
    )
    saved_ontology = SavedOntology(spark, out)
    saved_ontology.save(*make_ontology("bcd"), table(spark, "linked_rows", row), 100)
    name_lookup_calls = record_calls(monkeypatch, hierarchy, "with_term_name")
    saved_ontology.update(*make_ontology("bcde", c="renamed"))
    inferred_df = saved_ontology.read("downfilled").filter("inferred")
    assert_rows_equal(column(inferred_df, "disease_label"), ["b", "renamed", "d", "e"])
    assert_rows_equal(
        column(name_lookup_calls[0][0], "disease_id"), ["MONDO:c", "MONDO:e"]
    )


def test_find_branch_treatments_computes_range_join_once(spark):
    positions_df = spark.range(3).selectExpr("string(id) AS id", "id AS position")
    intervals_df = positions_df.selectExpr(
        "position", "position AS first", "2L AS last"
    )
    treatments_df = make_df(
        spark, "drug_id string, disease_id string", ("A", "1"), ("A", "2")
    )
    labels = reachability.IntervalLabels(positions_df, intervals_df)
    result_df = reachability.find_branch_treatments(
        treatments_df, labels, positions_df.select("id")
    )
    assert "shiftright(" not in result_df._jdf.queryExecution().analyzed().toString()
    assert_rows_equal(result_df, [("0", "A", 2), ("1", "A", 2), ("2", "A", 1)])


def test_audit_computes_sccs_only_for_cycle_candidates(spark, monkeypatch):
    monkeypatch.delattr(cycles, "term_groups")
    edges_df = links(spark, ["ab", "bc", "cb", "cd", "ee"])
    audit_df = hierarchy.audit_ontology(
        table(spark, "ontology_nodes"), edges_df, root="a"
    )
    assert_rows_equal(
        audit_df.select("id", "on_cycle"), [(term, term in "bce") for term in "abcde"]
    )
