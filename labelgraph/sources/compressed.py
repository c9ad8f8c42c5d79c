"""Decompress files once to shared storage so that each can be parsed in parallel.

Compressed streams are not splittable. Decompression is much faster than parsing, however, so it is
the only step limited to one task per file.
"""

from __future__ import annotations

import io
import posixpath
import uuid
from functools import partial
from types import SimpleNamespace
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, when

from labelgraph.runtime import materialize_measured, scratch_folder, shared_folder
from labelgraph.schemas import LONG, STRING, struct
from labelgraph.sources.access import BUFFER_BYTES, can_reach, resolve_filesystem
from labelgraph.sources.files import UnusableFileError, parse_files, file_suffix
from labelgraph.sources.listing import Listing
from labelgraph.sources.stored import qualify_path

# File suffixes mapped to Arrow codec names.
CODECS = {".bz2": "bz2", ".gz": "gzip", ".zst": "zstd"}
# Magic bytes for bzip2, gzip, and standard and skippable Zstandard frames.
MAGIC_BYTES = (b"BZh", b"\x1f\x8b", b"\x28\xb5\x2f\xfd", b"\x50\x2a\x4d\x18")
BAD_COMPRESSION = "bad_compression"
CHUNK_BYTES = 4 << 20

DECOMPRESSED_FILE_SCHEMA = struct(path=STRING, length=LONG)


def infer_codec(name: str) -> str | None:
    """Infer the compression codec from a file name, or return None if no codec matches."""
    return CODECS.get(posixpath.splitext(name.lower())[1])


def is_compressed(name: Column) -> Column:
    """Return whether the file name has the suffix of a supported compression codec."""
    return file_suffix(name).isin(*CODECS)


def inner_suffix(name: Column) -> Column:
    """Return the suffix before the codec's (`.csv` for `a.csv.gz`), or empty if uncompressed."""
    stem = regexp_replace(name, r"\.\w+$", "")
    return when(is_compressed(name), file_suffix(stem)).otherwise("")


def can_decompress(spark: SparkSession) -> bool:
    """Return whether tasks can write decompressed copies to the shared directory."""
    return can_reach(qualify_path(spark, shared_folder(spark)))


class _DecompressingReader(io.RawIOBase):
    def __init__(self, file: BinaryIO, codec: str):
        # Arrow closes the underlying file, but the caller may need it for another pass.
        non_closing_file = SimpleNamespace(
            read=file.read, close=lambda: None, closed=False
        )
        self._stream = pa.CompressedInputStream(
            pa.PythonFile(non_closing_file, "r"), codec
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        try:
            data = self._stream.read(len(buffer))
        except OSError as error:
            raise UnusableFileError(BAD_COMPRESSION) from error
        buffer[: len(data)] = data
        return len(data)


def open_decompressed(name: str, file: BinaryIO) -> BinaryIO:
    """Rewind a file and return a stream of its decompressed bytes.

    Some download tools decompress a file without renaming it, so the magic bytes are checked as
    well as the suffix. Reading a corrupt stream raises `UnusableFileError`.
    """
    file.seek(0)
    codec = infer_codec(name) if file.read(4).startswith(MAGIC_BYTES) else None
    file.seek(0)
    return (
        io.BufferedReader(_DecompressingReader(file, codec), BUFFER_BYTES)
        if codec
        else file
    )


def validate_compressed_file(name: str, file: BinaryIO) -> None:
    """Read a compressed file in full, raising `UnusableFileError` if it is truncated or corrupt."""
    decompressed = open_decompressed(name, file)
    while decompressed is not file and decompressed.read(CHUNK_BYTES):
        pass


def _write_decompressed_copy(folder: str, name: str, file: BinaryIO) -> list[dict]:
    """Decompress to a unique path, so failed or speculative task attempts cannot conflict."""
    path = f"{folder}/{uuid.uuid4().hex}"
    file_system, location = resolve_filesystem(path)
    file_system.create_dir(posixpath.dirname(location))
    chunks = iter(partial(open_decompressed(name, file).read, CHUNK_BYTES), b"")
    with file_system.open_output_stream(location, compression=None) as output:
        try:
            length = sum(map(output.write, chunks))
        except UnusableFileError:
            length = None
    return [{"path": path, "length": length}]


def try_decompress_files(files: DataFrame) -> tuple[Listing, DataFrame]:
    """Decompress the listed files, replacing `path` and `length` with those of each copy.

    Each task buffers only a few megabytes at a time. Truncated and corrupt files are returned
    separately, with a `status`.
    """
    spark = files.sparkSession
    write_copy = partial(
        _write_decompressed_copy, qualify_path(spark, scratch_folder(spark, "inflated"))
    )
    copies_df, n_bytes = materialize_measured(
        parse_files(files, write_copy, DECOMPRESSED_FILE_SCHEMA),
        "plain-copies",
        F.sum("length"),
    )
    valid_listing = Listing(copies_df.filter("length IS NOT NULL"), n_bytes or 0)
    corrupt_df = copies_df.filter("length IS NULL").drop(
        *DECOMPRESSED_FILE_SCHEMA.names
    )
    return valid_listing, corrupt_df.withColumn("status", lit(BAD_COMPRESSION))


def decompress_files(files: DataFrame) -> Listing:
    """Like `try_decompress_files`, but raise `UnusableFileError` on a truncated or corrupt file."""
    valid_listing, corrupt_df = try_decompress_files(files)
    if not corrupt_df.isEmpty():
        raise UnusableFileError(BAD_COMPRESSION)
    return valid_listing
