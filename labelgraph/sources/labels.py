"""Read US drug labels from zip archives, each with one HL7 Structured Product Labeling document."""

from __future__ import annotations

import re
import zipfile
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import Any, BinaryIO, NamedTuple
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType

from labelgraph.schemas import LONG, STRING, struct
from labelgraph.sources.files import OK, XML_ERRORS, ZIP_ERRORS, parse_files, parse_xml
from labelgraph.sources.listing import FileTree

HL7 = "{urn:hl7-org:v3}"

# File name prefixes of the sidecar files created by macOS and office applications.
SIDECAR_PREFIXES = ("._", "~$")

XML_ENCODING_PATTERN = re.compile(rb"<\?xml[^>]*encoding\s*=\s*[\"']([\w.-]+)")

SECTION_SCHEMA = struct(
    code=STRING,
    section_id=STRING,
    code_system=STRING,
    display_name=STRING,
    title=STRING,
    text=STRING,
)


class LabelExtractor(NamedTuple):
    """A label field's Spark type and the function that extracts it from the XML document."""

    data_type: DataType
    read: Callable[[Element], Any]


def _first(element: Element, tag: str) -> Element | None:
    return next(element.iter(HL7 + tag), None)


def _extract_ingredient_names(label: Element) -> list[str]:
    moieties = label.iter(HL7 + "activeMoiety")
    return [
        name.text
        for moiety in moieties
        for name in moiety.findall(HL7 + "name")
        if name.text
    ]


def _extract_codes(label: Element) -> list[str]:
    return [
        code.get("code") for code in label.iter(HL7 + "code") if "code" in code.attrib
    ]


def _extract_sections(
    label: Element, codes: Collection[str] | None, glue: str, all_blocks: bool
) -> list[dict]:
    sections_by_code = {}
    for section in label.iter(HL7 + "section"):
        code_element = _first(section, "code")
        code = None if code_element is None else code_element.get("code")
        if (
            code is None
            or code in sections_by_code
            or (codes is not None and code not in codes)
        ):
            continue
        title = _first(section, "title")
        blocks = list(section.iter(HL7 + "text"))[: None if all_blocks else 1]
        sections_by_code[code] = {
            "code": code,
            "section_id": section.get("ID", ""),
            "code_system": code_element.get("codeSystem", ""),
            "display_name": code_element.get("displayName", ""),
            "title": None if title is None else title.text,
            "text": (
                " ".join(glue.join(block.itertext()) for block in blocks)
                if blocks
                else None
            ),
        }
    return list(sections_by_code.values())


INGREDIENT_NAMES = LabelExtractor(ArrayType(STRING), _extract_ingredient_names)
CODES = LabelExtractor(ArrayType(STRING), _extract_codes)


def sections(
    codes: Collection[str] | None, glue: str, all_blocks: bool = False
) -> LabelExtractor:
    """Build an extractor for the first section with each code in `codes` (all codes if None).

    The text nodes within each text block are joined with `glue`.
    """
    extract = partial(_extract_sections, codes=codes, glue=glue, all_blocks=all_blocks)
    return LabelExtractor(ArrayType(SECTION_SCHEMA), extract)


def _is_document(member: str) -> bool:
    return (
        "/" not in member
        and member.endswith(".xml")
        and not member.startswith(SIDECAR_PREFIXES)
    )


def _parse_document(document: bytes) -> Element:
    try:
        return parse_xml(document)
    except ValueError:
        # The XML parser cannot decode multi-byte encodings other than UTF-8 and UTF-16.
        encoding_match = XML_ENCODING_PATTERN.match(document)
        if encoding_match is None:
            raise
        return parse_xml(document.decode(encoding_match[1].decode()))


def _parse_archive(
    file_name: str, file: BinaryIO, readers: dict[str, Callable]
) -> dict:
    if file_name.startswith(SIDECAR_PREFIXES) or not file_name.endswith(".zip"):
        return {"status": "ignored"}
    try:
        with zipfile.ZipFile(file) as archive:
            member = max(filter(_is_document, archive.namelist()), default=None)
            if member is None:
                return {"status": "no_xml"}
            document = archive.read(member)
    except ZIP_ERRORS:
        return {"status": "bad_zip"}
    metadata = {"member": member, "n_bytes": len(document)}
    try:
        label = _parse_document(document)
    except XML_ERRORS:
        return {"status": "bad_xml", **metadata}
    return {
        "status": OK,
        **metadata,
        **{name: read(label) for name, read in readers.items()},
    }


def read_label_archives(archives: DataFrame, **extractors: LabelExtractor) -> DataFrame:
    """Parse each archive once, adding `status`, `member`, `n_bytes` and one column per extractor.

    The top-level XML member whose name sorts last is parsed. Unusable files keep their row, with
    status `ignored`, `bad_zip`, `no_xml` or `bad_xml` and nulls in the extracted columns.
    """
    types = {name: extractor.data_type for name, extractor in extractors.items()}
    readers = {name: extractor.read for name, extractor in extractors.items()}
    schema = struct(status=STRING, member=STRING, n_bytes=LONG, **types)
    return parse_files(
        archives, lambda name, file: [_parse_archive(name, file, readers)], schema
    )


def to_label_archives(tree: FileTree) -> DataFrame:
    """Convert a file listing to `label_archives`, with `path` and `length` instead of `content`.

    Only the XML member of each archive is fetched; images are never read.
    """
    return tree.listing.files.drop("root").withColumnRenamed("file_id", "archive_id")


def list_label_archives(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List the files under `paths` in the format returned by `to_label_archives`."""
    return to_label_archives(FileTree(spark, paths))
