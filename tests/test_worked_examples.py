"""Test reports on a small synthetic dataset against manually computed results."""

from datetime import UTC, datetime

import pytest

from labelgraph.operators.hierarchy import SUBCLASS_OF
from labelgraph.operators.linking import count_link_outcomes
from labelgraph.queries import files, hierarchy, merging, reports
from labelgraph.sources.folders import Outputs
from tests import documents
from tests.support import (
    assert_rows_equal,
    column,
    collect_as_dicts,
    make_df,
    write_tables,
)

TREATS, HARMS = "indication", "contraindication"
# Bird flu is a subclass of flu, which is a subclass of infection. Gout has no ontology edges.
INFECTION = "MONDO:1"
FLU = "MONDO:2"
BIRD_FLU = "MONDO:3"
GOUT = "MONDO:9"
MARCH = datetime(2025, 3, 1, tzinfo=UTC)
AUGUST = datetime(2025, 8, 1, tzinfo=UTC)

ROW_COLUMNS = ("row_id", "source", "relation", "drug_id", "disease_id", "linked_at")
ROWS = [
    (1, "FDA", TREATS, "A:1", INFECTION, MARCH),
    (2, "EMA", TREATS, "A:1", INFECTION, AUGUST),
    (3, "FDA", HARMS, "A:1", FLU, MARCH),
    (4, "FDA", HARMS, "A:1", FLU, AUGUST),
    (5, "EMA", TREATS, "A:1", GOUT, MARCH),
    (6, "PMDA", TREATS, "B:1", BIRD_FLU, AUGUST),
    (7, "FDA", HARMS, "C:1", GOUT, AUGUST),
    (8, "FDA", TREATS, "Error", FLU, AUGUST),
]
CLAIMS = [
    ("OLD:1", BIRD_FLU),
    ("B:1", INFECTION),
    ("B:1", FLU),
    ("C:1", GOUT),
    ("C:1", None),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        linked_rows=[dict(zip(ROW_COLUMNS, row)) for row in ROWS],
        ontology_edges=[(FLU, SUBCLASS_OF, INFECTION), (BIRD_FLU, SUBCLASS_OF, FLU)],
        graph_edges=[
            *(("graph_a", *edge) for edge in CLAIMS),
            ("graph_b", "A:1", GOUT),
        ],
        equivalences=[("OLD:1", "A:1")],
    )


def test_conflict_propagates_to_descendant_diseases(spark, data):
    expected = [
        ("A:1", disease, [INFECTION], [FLU], False) for disease in (FLU, BIRD_FLU)
    ]
    assert_rows_equal(hierarchy.conflicting_pairs(spark, data), expected)


def test_downfill_impact_is_drug_count_times_descendant_count(spark, data):
    expected = [(TREATS, INFECTION, 1, 2, 2), (HARMS, FLU, 1, 1, 1)]
    assert_rows_equal(hierarchy.downfill_impact(spark, data), expected)


def test_novel_edge_is_explained_by_nearest_known_disease(spark, data):
    assert_rows_equal(
        reports.explain_novel_edges(spark, data),
        [
            ("B:1", BIRD_FLU, "broader_known", FLU, 1),
            ("A:1", INFECTION, "new_drug", None, None),
            ("A:1", GOUT, "new_drug", None, None),
        ],
    )


def test_external_edges_are_graded_using_preferred_ids(spark, data):
    assert_rows_equal(
        reports.grade_outside_edges(spark, data),
        [
            ("graph_a", "A:1", BIRD_FLU, "inferred", "inferred", "conflict"),
            ("graph_a", "B:1", INFECTION, "absent", "absent", "unknown"),
            ("graph_a", "B:1", FLU, "absent", "absent", "unknown"),
            ("graph_a", "C:1", GOUT, "absent", "asserted", "contradicted"),
            ("graph_b", "A:1", GOUT, "asserted", "absent", "supported"),
        ],
    )


def test_gaps_are_reported_only_for_regulators_that_list_the_drug(spark, data):
    assert_rows_equal(
        merging.regulator_gaps(spark, data), [("A:1", GOUT, "FDA", ["EMA"], MARCH)]
    )


def test_release_diff_reports_pair_and_source_changes(spark, data):
    assert_rows_equal(
        merging.release_diff(spark, data),
        [
            (TREATS, "A:1", INFECTION, "sources_changed", ["FDA"], ["EMA"]),
            (TREATS, "A:1", GOUT, "removed", ["EMA"], []),
            (TREATS, "B:1", BIRD_FLU, "added", [], ["PMDA"]),
            (HARMS, "C:1", GOUT, "added", [], ["FDA"]),
        ],
    )


def test_link_outcomes_count_each_name_once(spark):
    links_df = make_df(
        spark,
        "entity_type string, first_id string, chosen_id string, status string",
        ("drug", "A:1", "A:1", "ok"),
        ("drug", "A:1", "A:2", "ok"),
        ("drug", "A:1", "A:3", "not_normalized"),
        ("drug", "A:1", None, "no_match"),
    )
    counts = {
        "names": 4,
        "ok": 2,
        "no_candidate": 0,
        "no_match": 1,
        "not_normalized": 1,
    }
    expected = {
        "entity_type": "drug",
        "n_replaced": 2,
        **{f"n_{k}": n for k, n in counts.items()},
    }
    assert collect_as_dicts(count_link_outcomes(links_df)) == [expected]


def test_older_lists_in_mixed_formats_are_imported_for_merging_jobs(
    spark, data, tmp_path, out
):
    header = ["Unnamed: 0", "disease IDs", "drug ID", "disease treated"]
    sheet = documents.sheet_row(1, header) + documents.sheet_row(
        2, ["0", GOUT, "X:1", "gout"]
    )
    file_contents = {
        "ema_indications/a.xlsx": documents.make_workbook(sheet),
        "ema_indications/b.csv": b',drug ID,list of diseases,disease IDs\r\n0,X:2,"a,b",Error\r\n',
        "ema_indications/c.tsv": b"drug ID\tdisease label\nX:3\tflu",
        "ema_indications/d.xlsx": b"cut",
        "fda_contraindications/e.tsv": b'drug ID\tdisease curie\ttext\nX:4\tY:1\t"a\n\tb"',
    }
    for relative_path, content in file_contents.items():
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_bytes(content)
    imported_df = merging.import_older_lists(spark, str(tmp_path), out)
    assert_rows_equal(
        imported_df.select("source", "pair_key", "disease_name", "text"),
        [("EMA", f"X:1|{GOUT}", "gout", None), ("EMA", "X:2|Error", "a,b", None)]
        + [("FDA", "X:4|Y:1", None, "a\n\tb")],
    )
    assert_rows_equal(
        Outputs(spark, out).read("rejected_lists").select("file_name", "reason"),
        [("c.tsv", "missing_column: disease_id"), ("d.xlsx", "unreadable")],
    )
    assert_rows_equal(
        merging.training_pairs(spark, out), [("X:1", GOUT, True), ("X:4", "Y:1", False)]
    )
    ground_truth_df = hierarchy.ground_truth_table(spark, data, older_dir=out)
    assert_rows_equal(
        ground_truth_df.filter("drug_id LIKE 'X:%'").select("drug_id", "source_text"),
        [("X:1", None), ("X:4", "a\n\tb")],
    )


def test_workbook_with_out_of_range_row_number_is_quarantined(
    spark, data, tmp_path, out
):
    record = ("Human", "Authorised", "a", "For flu.")
    header = documents.sheet_row(9, documents.EMA_HEADERS.values())
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "good.xlsx").write_bytes(documents.make_ema_workbook(record))
    invalid_workbook = documents.make_workbook(
        header + documents.sheet_row(99_999_999_999, record)
    )
    (tmp_path / "raw" / "bad.xlsx").write_bytes(invalid_workbook)
    assert (
        files.read_ema_workbooks(spark, data, out, str(tmp_path / "raw")).count() == 1
    )
    assert column(Outputs(spark, out).read("rejected_approvals"), "reason") == [
        "bad_workbook"
    ]
