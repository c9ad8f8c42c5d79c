"""Tests for reading and filtering approval files. The malformed files are synthetic."""

import pytest

from labelgraph.operators import approvals
from labelgraph.queries import files
from labelgraph.sources.approvals import (
    EMA_HEADERS,
    PMDA_HEADERS,
    list_approval_files,
    read_approval_files,
    records,
)
from labelgraph.sources.folders import Outputs
from tests.documents import (
    make_ema_workbook,
    make_pmda_csv,
    sheet_row,
    make_workbook,
    make_zip,
)
from tests.support import assert_rows_equal, column, make_df, write_tables

pytestmark = pytest.mark.side_by_side

HEADER = list(EMA_HEADERS.values())
DRUG, TEXT = PMDA_HEADERS.values()
VALUES = ["NA", "None", " é <&> ", 'a, "b"\nc', "long " * 40_000, None]


def write_approval_files(tmp_path, **files_by_source):
    contents = [
        (source, content)
        for source, source_files in files_by_source.items()
        for content in source_files
    ]
    rows = [
        (file_id, source, f"file {file_id}", content)
        for file_id, (source, content) in enumerate(contents)
    ]
    return write_tables(tmp_path / "tables", approval_files=rows)


def reasons(spark, output_dir):
    return (
        Outputs(spark, output_dir)
        .read("rejected_approvals")
        .select("file_id", "reason")
    )


def test_records_round_trip_unchanged(spark, tmp_path):
    pairs = [(drug_name, text) for drug_name in VALUES for text in VALUES]
    data_dir = write_approval_files(
        tmp_path,
        EMA=[make_ema_workbook(*(("Human", None, *pair) for pair in pairs))],
        PMDA=[make_pmda_csv(*pairs)],
    )
    assert_rows_equal(
        files.read_ema_workbooks(spark, data_dir),
        [(0, row_no, "Human", None, *pair) for row_no, pair in enumerate(pairs, 10)],
    )
    assert_rows_equal(
        files.read_pmda_csv(spark, data_dir),
        [(1, row_no, *pair) for row_no, pair in enumerate(pairs, 1)],
    )


def test_workbook_reader_handles_mixed_cell_representations(spark, tmp_path):
    shared_strings = "<si><t>Human</t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    header = sheet_row(9, ["Other", *HEADER[:3], "Category"]).replace(
        "</row>", f'<c r="AB9" t="str"><v>{HEADER[3]}</v></c></row>'
    )
    body = (
        '<row r="12"><c r="B12" t="s"><v>0</v></c><c r="C12"/><c r="AB12" t="s"><v>1</v></c></row>'
        "<row><c><v>1</v></c><c><v>2.50</v></c></row>"
    )
    data_dir = write_approval_files(
        tmp_path,
        EMA=[
            make_workbook(
                header + body + sheet_row(20, ["x", "", None, None, "x"]),
                shared_strings,
            )
        ],
    )
    expected = [(0, 12, "Human", None, None, "rich"), (0, 13, "2.50", None, None, None)]
    assert_rows_equal(files.read_ema_workbooks(spark, data_dir), expected)


def test_malformed_workbooks_are_quarantined(spark, tmp_path, out):
    valid_workbook = make_ema_workbook(("Human", "Authorised", "a", "b"))
    bad_header_workbook = make_ema_workbook(
        ("Human", "Authorised", "a", "b"), header=["category", *HEADER[1:]]
    )
    data_dir = write_approval_files(
        tmp_path,
        EMA=[
            valid_workbook,
            valid_workbook[:200],
            make_zip({"a": ""}),
            make_workbook("<row"),
            bad_header_workbook,
        ],
    )
    assert column(files.read_ema_workbooks(spark, data_dir, out), "file_id") == [0]
    parse_errors = [(file_id, "bad_workbook") for file_id in (1, 2, 3)]
    assert_rows_equal(
        reasons(spark, out), [*parse_errors, (4, "missing_header: Category")]
    )


def test_csv_reader_handles_ragged_blank_and_multiline_records(spark, tmp_path):
    csv_text = f'\ufeff\n{TEXT},Notes,{DRUG},{TEXT}\r\n"a\r\n\nb ""c""",,d,x,y\n\r\nsh\rort\n""\n,,e'
    df = files.read_pmda_csv(
        spark, write_approval_files(tmp_path, PMDA=[csv_text.encode()])
    ).drop("file_id")
    assert_rows_equal(
        df,
        [
            (1, "d", 'a\r\n\nb "c"'),
            (2, None, "sh\rort"),
            (3, None, None),
            (4, "e", None),
        ],
    )


def test_malformed_csv_files_are_rejected_entirely(spark, tmp_path, out):
    valid_csv = make_pmda_csv(("a", "b"))
    malformed_csvs = [
        valid_csv.decode().encode("utf-16"),
        valid_csv + b'"open',
        valid_csv + b'"a"b,c',
        f"{DRUG}\na".encode(),
    ]
    assert files.read_pmda_csv(
        spark, write_approval_files(tmp_path, PMDA=malformed_csvs), out
    ).isEmpty()
    expected = ["bad_encoding", "bad_quoting", "bad_quoting", f"missing_header: {TEXT}"]
    assert_rows_equal(reasons(spark, out), list(enumerate(expected)))


def test_files_are_read_from_folders(spark, tmp_path):
    contents = {
        "EMA": make_ema_workbook(("Human", "Authorised", "a", "b")),
        "PMDA": make_pmda_csv(("a", "b")),
    }
    for source, content in contents.items():
        (tmp_path / source).mkdir()
        (tmp_path / source / "approvals").write_bytes(content)
        records_df = records(
            read_approval_files(
                list_approval_files(spark, str(tmp_path / source), source)
            )
        )
        assert_rows_equal(
            records_df.select("source", "drug_name", "text"), [(source, "a", "b")]
        )


def test_filters_ineligible_records_and_reports_counts(spark, tmp_path, out):
    statuses = ["Authorised", "Withdrawn", "Refused", None, "authorised"]
    ema_workbook = make_ema_workbook(
        *(("Human", status, "maß", None) for status in statuses),
        ("Human ", "Authorised"),
    )
    data_dir = write_approval_files(
        tmp_path,
        EMA=[ema_workbook],
        PMDA=[make_pmda_csv(("a", "b"), ("a", None), (None, "b"))],
    )
    standardized_df = files.standardize_approvals(spark, data_dir, out)
    assert_rows_equal(
        standardized_df, [(0, 10, "EMA", "maß", None), (1, 1, "PMDA", "a", "b")]
    )
    assert_rows_equal(
        Outputs(spark, out).read("approval_counts"),
        [("EMA", 6, 1, 5), ("PMDA", 3, 1, 2)],
    )
    expected_not_refused = [
        (0, row_no, status, "MASS", None)
        for row_no, status in enumerate(statuses, 10)
        if status != "Refused"
    ]
    assert_rows_equal(files.ema_not_refused(spark, data_dir), expected_not_refused)


def test_each_regulator_can_be_standardized_independently(spark):
    schema = (
        "category string, authorisation_status string, drug_name string, text string"
    )
    df = make_df(
        spark, schema, ("Human", "Authorised", "a", None), (None, None, "b", "text")
    )
    assert column(approvals.standardize_ema(df), "drug_name") == ["a"]
    assert column(approvals.standardize_pmda(df), "drug_name") == ["b"]
    with pytest.raises(ValueError, match="policy"):
        approvals.standardize_ema(df, "all")
