"""Tests for resource usage when importing large workbooks, using synthetic documents."""

import io
from xml.etree.ElementTree import ParseError

import pytest

from labelgraph.queries import merging
from labelgraph.sources.files import XML_CHUNK_BYTES, stream_xml
from labelgraph.sources.folders import Outputs
from tests.support import assert_rows_equal, record_calls
from tests.test_large_files import make_shared_strings_workbook, write_files


def test_sheet_rows_are_materialized_once_before_saving(spark, tmp_path, monkeypatch):
    workbook = make_shared_strings_workbook(
        [("drug_id", "disease_id", "text"), ("A:1", "D:1", "said")]
    )
    input_dir = write_files(tmp_path, {"fda_indications/list.xlsx": workbook})
    save_calls = record_calls(monkeypatch, Outputs, "save")
    imported_df = merging.import_older_lists(spark, input_dir)
    assert_rows_equal(
        imported_df.select("drug_id", "disease_id", "text"), [("A:1", "D:1", "said")]
    )
    (saved_df,) = (df for _, name, df in save_calls if name == "linked_rows")
    assert any("/sheets-" in path for path in saved_df.inputFiles())


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
@pytest.mark.parametrize("padding", [0, XML_CHUNK_BYTES - 12, 3 * XML_CHUNK_BYTES])
def test_stream_xml_rejects_doctype_at_any_offset(encoding, padding):
    document = f"<!--{' ' * padding}--><!DOCTYPE a [<!ENTITY b 'c'>]><a><d>&b;</d></a>"
    with pytest.raises(ParseError, match="DOCTYPE"):
        list(stream_xml(io.BytesIO(document.encode(encoding)), depth=1))
