"""Parse UTF-8 delimited text with RFC 4180 quoting, starting from any line."""

from __future__ import annotations

import codecs
import csv
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

from labelgraph.sources.files import UnusableFileError

COMMA, TAB = ",", "\t"
BAD_ENCODING, BAD_QUOTING, OPEN_QUOTE = (
    "bad_encoding",
    "bad_quoting",
    "ends_inside_quotes",
)

BARE_CR_PATTERN = re.compile("\r(?!\n)")
SURROGATE_SENTINEL = "\ud800"
MAX_FIELD_SIZE = 2**31 - 1


class UnclosedQuoteError(UnusableFileError):
    """Raised when the input ends inside a quoted field."""


def read_records(
    lines: Iterable[bytes],
    sep: str = COMMA,
    at_start: bool = True,
    in_quotes: bool = False,
) -> Iterator[list[str]]:
    """Yield each record's fields. Only LF and CRLF terminate a record; blank lines are skipped.

    If `at_start` is true, the input is the start of a file and any byte order mark is skipped. If
    `in_quotes` is true, the input begins inside a quoted field, so the first record is the
    remainder of one that started earlier.
    """
    has_bare_cr = exhausted = False
    lines = iter(lines)
    bom = codecs.BOM_UTF8 if at_start else b""
    first_line = [
        b'"' * in_quotes + line.removeprefix(bom) for line in islice(lines, 1)
    ]

    def decode_lines() -> Iterator[str]:
        nonlocal has_bare_cr, exhausted
        for line in map(bytes.decode, chain(first_line, lines)):
            if "\r" in line:
                # csv.reader treats a bare CR as a record terminator, so mask it during parsing.
                line, n_replaced = BARE_CR_PATTERN.subn(SURROGATE_SENTINEL, line)
                has_bare_cr |= n_replaced > 0
            yield line
        exhausted = True

    csv.field_size_limit(MAX_FIELD_SIZE)
    try:
        for fields in filter(
            None, csv.reader(decode_lines(), delimiter=sep, strict=True)
        ):
            yield (
                [f.replace(SURROGATE_SENTINEL, "\r") for f in fields]
                if has_bare_cr
                else fields
            )
            has_bare_cr = False
    except UnicodeDecodeError as error:
        raise UnusableFileError(BAD_ENCODING) from error
    except csv.Error as error:
        raise (
            UnclosedQuoteError(OPEN_QUOTE)
            if exhausted
            else UnusableFileError(BAD_QUOTING)
        ) from error
