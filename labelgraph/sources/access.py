"""Direct, buffered file access from Spark tasks, on any filesystem that PyArrow supports."""

from __future__ import annotations

import io
import re
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem

BUFFER_BYTES = 1 << 18
STORE_URI_PATTERN = re.compile(r"([\w+.-]+:(?://[^/]*)?)(.*)", re.DOTALL)

_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


class StoreError(Exception):
    """Raised when a storage read fails, so that parsers do not mistake it for a corrupt file."""


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to its filesystem and the path within that filesystem."""
    base_uri, uri_path = STORE_URI_PATTERN.fullmatch(path).groups()
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = FileSystem.from_uri(
            re.sub("^s3a:", "s3:", base_uri) + "/"
        )
    file_system, root = _filesystem_cache[base_uri]
    return file_system, root.rstrip("/") + uri_path


def can_reach(path: str) -> bool:
    """Return whether `resolve_filesystem` supports the path. If not, only Spark can read it."""
    try:
        resolve_filesystem(path)
    except (pa.ArrowInvalid, OSError):
        return False
    return True


class _StoredFile(io.RawIOBase):
    def __init__(self, path: str):
        file_system, location = resolve_filesystem(path)
        self._file = file_system.open_input_file(location)
        self._position = 0
        self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("cannot seek before the start of a file")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        try:
            data = self._file.read_at(len(buffer), min(self._position, self._size))
        except OSError as error:
            raise StoreError(error) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file = None
        super().close()


def open_file(path: str) -> BinaryIO:
    """Open a file as a buffered, seekable stream that fetches bytes on demand."""
    return io.BufferedReader(_StoredFile(path), BUFFER_BYTES)
