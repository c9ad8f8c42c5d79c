"""Tests for reading label archives. The malformed files are synthetic."""

import io
import re
import zipfile
from collections import Counter
from xml.dom import minidom

import pytest

from labelgraph.operators import sections
from labelgraph.queries import files
from labelgraph.sources.folders import Outputs
from labelgraph.sources.labels import list_label_archives, read_label_archives
from tests.documents import (
    CONTRAINDICATIONS,
    INDICATIONS,
    USAGE,
    label,
    make_label_zip,
    section,
    make_zip,
)
from tests.support import (
    NEW_YEAR,
    assert_rows_equal,
    column,
    collect_as_dicts,
    read_rows,
    table,
)

pytestmark = pytest.mark.side_by_side

HL7_NAMESPACE = "urn:hl7-org:v3"


def archives(spark, *contents):
    named_contents = (
        content if isinstance(content, tuple) else ("a.zip", content)
        for content in contents
    )
    rows = (
        (n, "folder", name, NEW_YEAR, content)
        for n, (name, content) in enumerate(named_contents)
    )
    return table(spark, "label_archives", *rows)


def declared(encoding, document):
    return f'<?xml version="1.0" encoding="{encoding}"?>{document}'


def test_invalid_archives_report_rejection_reason(spark):
    valid_zip = make_label_zip()
    xml_size = len(label())
    cases = {
        ("._a.zip", valid_zip): ("ignored", None, None),
        ("~$a.zip", valid_zip): ("ignored", None, None),
        ("a.ZIP", valid_zip): ("ignored", None, None),
        b"": ("bad_zip", None, None),
        valid_zip[:-9]: ("bad_zip", None, None),
        valid_zip[:45] + b"\xff\xff\xff" + valid_zip[48:]: ("bad_zip", None, None),
        make_zip({"in/a.xml": label(), "._a.xml": label(), "a.XML": label()}): (
            "no_xml",
            None,
            None,
        ),
        make_zip({"a.xml": label(), "b.xml": "<cut"}): ("bad_xml", "b.xml", 4),
        make_zip({"a.xml": ""}): ("bad_xml", "a.xml", 0),
        make_zip({"a.xml": "<!DOCTYPE a><a/>"}): ("bad_xml", "a.xml", 16),
        make_zip({"a.xml": "<!DOCTYPE a><a/>".encode("utf-16")}): (
            "bad_xml",
            "a.xml",
            34,
        ),
        make_zip({"a.xml": b"<a>\xe9</a>"}): ("bad_xml", "a.xml", 8),
        make_zip({"a.xml": declared("unheard", "<a/>")}): ("bad_xml", "a.xml", 44),
        make_zip({"a.xml": "<a><!-- <!DOCTYPE --></a>"}): ("ok", "a.xml", 25),
        make_zip({"a.xml": label(), "B.xml": "<cut"}): ("ok", "a.xml", xml_size),
    }
    result_df = read_label_archives(archives(spark, *cases)).select(
        "archive_id", "status", "member", "n_bytes"
    )
    assert_rows_equal(
        result_df, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


@pytest.mark.parametrize(
    ("encoding", "name"), [("ISO-8859-1", "É"), ("UTF-16", "É"), ("Shift_JIS", "薬")]
)
def test_xml_is_decoded_with_declared_encoding(spark, encoding, name):
    zip_bytes = make_zip(
        {"a.xml": declared(encoding, label(ingredients=[name])).encode(encoding)}
    )
    assert_rows_equal(
        sections.extract_ingredients(archives(spark, zip_bytes)), [(0, [name])]
    )


def test_tags_are_stripped_or_replaced_with_spaces(spark):
    text = "<paragraph>A &amp; B</paragraph><paragraph>C<sub>2</sub>\xa0</paragraph>"
    archives_df = archives(
        spark,
        make_label_zip(
            section(INDICATIONS, text), section(USAGE), section(INDICATIONS, "later")
        ),
    )
    assert_rows_equal(
        sections.extract_section_text(archives_df),
        [(0, INDICATIONS, "A & BC2\xa0"), (0, USAGE, "")],
    )
    assert_rows_equal(
        sections.extract_sections(archives_df).select(
            "code", "found", "section_id", "text"
        ),
        [
            (INDICATIONS, True, "", "A & B C 2"),
            (USAGE, True, "", None),
            (CONTRAINDICATIONS, False, None, None),
        ],
    )


def test_all_blocks_option_includes_additional_text_blocks(spark):
    archives_df = archives(
        spark,
        make_label_zip(section(INDICATIONS, "first", more=section("1-1", "second"))),
    )
    assert column(sections.mine_labels(archives_df), "indications") == ["first"]
    assert column(
        sections.mine_labels(archives_df, all_blocks=True), "indications"
    ) == ["first second"]


def test_combination_drug_names_are_normalized_and_other_namespaces_ignored(spark):
    non_hl7_zip = make_zip(
        {
            "a.xml": label(section(INDICATIONS, "x"), ingredients=["a"]).replace(
                HL7_NAMESPACE, "urn:other"
            )
        }
    )
    mined_df = sections.mine_labels(
        archives(
            spark, make_label_zip(ingredients=["b", "", "aß ", "B"]), non_hl7_zip, b""
        )
    )
    assert_rows_equal(
        mined_df.select("ingredients", "drug_name", "indications"),
        [(["ASS ", "B"], "ASS , B", None), ([], None, None), (None, None, None)],
    )


def test_archives_are_read_recursively_without_modifying_source_files(spark, tmp_path):
    contents = {
        "a.zip": make_label_zip(ingredients=["a"]),
        "x y/deep/b c.zip": b"cut",
        "x y/~$a.zip": b"lock",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    mined_df = sections.mine_labels(list_label_archives(spark, str(tmp_path)))
    assert_rows_equal(
        mined_df.select("file_name", "status", "drug_name"),
        [
            ("a.zip", "ok", "A"),
            ("b c.zip", "bad_zip", None),
            ("~$a.zip", "ignored", None),
        ],
    )
    contents_after = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*.*")
    }
    assert contents_after == contents


def test_hidden_and_empty_files_are_listed_regardless_of_base_directory(
    spark, tmp_path
):
    valid_zip = make_label_zip(ingredients=["a"])
    names = ["ok.zip", "_ok.zip", ".ok.zip", "_in 50%/é #1.zip", "._c.zip", "empty.zip"]
    visible_dir = tmp_path / "here"
    hidden_dir = tmp_path / "_elsewhere" / "a b"
    for path in (
        base_dir / name for base_dir in (visible_dir, hidden_dir) for name in names
    ):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"" if path.name == "empty.zip" else valid_zip)
    visible_dir_df, hidden_dir_df = (
        read_label_archives(list_label_archives(spark, str(base_dir))).drop(
            "folder", "received_at"
        )
        for base_dir in (visible_dir, hidden_dir)
    )
    statuses = ["ok", "ok", "ok", "ok", "ignored", "bad_zip"]
    expected = [
        (name.rpartition("/")[2], status) for name, status in zip(names, statuses)
    ]
    assert_rows_equal(visible_dir_df.select("file_name", "status"), expected)
    assert_rows_equal(visible_dir_df, hidden_dir_df)


def test_mine_labels_writes_quarantine_table_and_section_counts(spark, sample_dir, out):
    mined_rows = collect_as_dicts(files.mine_labels(spark, sample_dir, out))
    rejected_rows = [
        (row["archive_id"], row["status"])
        for row in mined_rows
        if row["status"] != "ok"
    ]
    assert_rows_equal(
        Outputs(spark, out).read("rejected_labels").select("archive_id", "reason"),
        rejected_rows,
    )
    section_counts = {
        name: sum(bool(row[name]) for row in mined_rows)
        for name in sections.SECTION_CODES
    }
    expected = [
        (
            name,
            len(mined_rows),
            count,
            len(mined_rows) - count - len(rejected_rows),
            len(rejected_rows),
        )
        for name, count in section_counts.items()
    ]
    assert_rows_equal(Outputs(spark, out).read("section_yield"), expected)
    assert_rows_equal(files.label_section_yield(spark, sample_dir), expected)


def first(node, tag_name):
    return next(iter(node.getElementsByTagNameNS(HL7_NAMESPACE, tag_name)), None)


def content(node, separator):
    """Return the text content of a DOM node, replacing each tag with `separator`."""
    if node.nodeType == node.ELEMENT_NODE:
        return (
            separator
            + "".join(content(child, separator) for child in node.childNodes)
            + separator
        )
    return node.data if node.nodeType == node.TEXT_NODE else ""


def extract_coded_sections(document):
    sections_by_code = {}
    for node in document.getElementsByTagNameNS(HL7_NAMESPACE, "section"):
        if first(node, "code") and first(node, "code").hasAttribute("code"):
            sections_by_code.setdefault(first(node, "code").getAttribute("code"), node)
    return sections_by_code


def described(node):
    if node is None:
        return False, None, None, None, None, None
    code, title, text = (
        first(node, tag_name) for tag_name in ("code", "title", "text")
    )
    return (
        True,
        node.getAttribute("ID"),
        code.getAttribute("codeSystem"),
        code.getAttribute("displayName"),
        title and content(title, "\0").split("\0")[1] or None,
        text and " ".join(content(text, " ").split()),
    )


@pytest.fixture(scope="module")
def parsed(spark, sample_dir):
    """Parse the valid sample labels with minidom as an independent reference."""
    members_by_archive = {
        row["archive_id"]: row["member"]
        for row in collect_as_dicts(
            files.read_label_archives(spark, sample_dir).filter("status = 'ok'")
        )
    }
    return {
        row["archive_id"]: minidom.parse(
            zipfile.ZipFile(io.BytesIO(row["content"])).open(member)
        )
        for row in read_rows(sample_dir, "label_archives")
        if (member := members_by_archive.get(row["archive_id"]))
    }


def test_sections_match_dom_reference(spark, sample_dir, parsed):
    sections_by_archive = {
        archive_id: extract_coded_sections(document)
        for archive_id, document in parsed.items()
    }
    expected_sections = [
        (archive_id, code, *described(sections_by_archive[archive_id].get(code)))
        for archive_id in sections_by_archive
        for code in sections.MINED_CODES
    ]
    assert_rows_equal(files.label_sections(spark, sample_dir), expected_sections)
    expected_texts = [
        (
            archive_id,
            code,
            re.sub(
                r"\s+", " ", content(text, "") if text else "", flags=re.ASCII
            ).strip(" "),
        )
        for archive_id in sections_by_archive
        for code, text in (
            (code, first(node, "text"))
            for code, node in sections_by_archive[archive_id].items()
        )
    ]
    assert_rows_equal(files.joined_section_text(spark, sample_dir), expected_texts)


def test_mined_labels_match_dom_reference(spark, sample_dir, parsed):
    expected = []
    for archive_id, document in parsed.items():
        name_nodes = document.getElementsByTagNameNS(HL7_NAMESPACE, "name")
        moieties = sorted(
            {
                content(node, "").upper()
                for node in name_nodes
                if node.parentNode.localName == "activeMoiety"
            }
            - {""}
        )
        texts = [
            described(extract_coded_sections(document).get(code))[-1]
            for code in sections.MINED_CODES
        ]
        expected.append(
            (archive_id, "ok", moieties, ", ".join(moieties) or None, *texts)
        )
    assert_rows_equal(
        files.mine_labels(spark, sample_dir).filter("status = 'ok'"), expected
    )


def test_code_inventory_matches_dom_reference(spark, sample_dir, parsed):
    occurrence_counts = Counter()
    label_counts = Counter()
    for document in parsed.values():
        nodes = document.getElementsByTagNameNS(HL7_NAMESPACE, "code")
        codes = [
            node.getAttribute("code") for node in nodes if node.hasAttribute("code")
        ]
        occurrence_counts.update(codes)
        label_counts.update(set(codes))
    assert_rows_equal(
        files.label_code_inventory(spark, sample_dir),
        [
            (code, count, label_counts[code])
            for code, count in occurrence_counts.items()
        ],
    )
