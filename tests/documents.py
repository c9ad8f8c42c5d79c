"""Builders for synthetic label archives and approval files used in tests."""

import csv
import io
import zipfile
from xml.sax.saxutils import escape

from labelgraph.sources.approvals import EMA_HEADERS, PMDA_HEADERS

INDICATIONS = "34067-9"
CONTRAINDICATIONS = "34070-3"
USAGE = "34068-7"
SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINK_NAMESPACE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def section(code, text=None, more=""):
    text_xml = "" if text is None else f"<text>{text}</text>"
    return f'<section><code code="{code}"/>{text_xml}{more}</section>'


def label(*body, ingredients=()):
    ingredients_xml = "".join(
        f"<activeMoiety><name>{escape(name)}</name></activeMoiety>"
        for name in ingredients
    )
    return (
        f'<document xmlns="urn:hl7-org:v3">{ingredients_xml}{"".join(body)}</document>'
    )


def make_label_zip(*body, ingredients=()):
    return make_zip({"label.xml": label(*body, ingredients=ingredients)})


def sheet_row(row_no, values):
    cells = (
        f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        for letter, value in zip("ABCDEFGH", values)
        if value is not None
    )
    return f'<row r="{row_no}">{"".join(cells)}</row>'


def make_workbook(rows_xml, shared_strings_xml=""):
    """Build an xlsx workbook whose first tab is stored as `sheet2.xml`."""
    sheets_xml = '<sheet name="Data" r:id="b"/><sheet name="Notes" r:id="a"/>'
    rels_xml = (
        '<Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{LINK_NAMESPACE}/sharedStrings" Target="strings.xml"/>'
    )
    sheet_template = (
        f"<worksheet {SHEET_NAMESPACE}><sheetData>{{}}</sheetData></worksheet>"
    )
    workbook_tag = f'<workbook {SHEET_NAMESPACE} xmlns:r="{LINK_NAMESPACE}">'
    return make_zip(
        {
            "xl/workbook.xml": f"{workbook_tag}<sheets>{sheets_xml}</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
            "xl/worksheets/sheet1.xml": sheet_template.format(""),
            "xl/worksheets/sheet2.xml": sheet_template.format(rows_xml),
            "xl/strings.xml": f"<sst {SHEET_NAMESPACE}>{shared_strings_xml}</sst>",
        }
    )


def make_ema_workbook(*records, header=tuple(EMA_HEADERS.values())):
    rows = (
        sheet_row(row_no, values)
        for row_no, values in enumerate([header, *records], start=9)
    )
    return make_workbook(sheet_row(1, ["Category"]) + "".join(rows))


def make_pmda_csv(*records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([PMDA_HEADERS.values(), *records])
    return buffer.getvalue().encode()
