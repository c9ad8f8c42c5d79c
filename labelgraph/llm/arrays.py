"""NumPy and Arrow helpers that tasks use to convert text batches into word and hash arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's intermediate arrays take tens of times as much memory as the input text.
BLOCK_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def draw(seeds: np.ndarray, index: int) -> np.ndarray:
    """Return the value at the zero-based `index` of each seed's SplitMix64 sequence."""
    return mix(seeds + np.uint64(int(GOLDEN) * (index + 1) % 2**64))


def below(hashes: np.ndarray, limit: int | np.ndarray) -> np.ndarray:
    """Scale 64-bit hashes to integers in `[0, limit)`, preserving their order."""
    return ((hashes >> 32) * np.asarray(limit, np.uint64) >> 32).view(np.int64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive range lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(values).tolist(), len(values)])
    )


def members(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two flat arrays: each element's range index and its position."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - offsets(sizes)[:-1])[range_ids],
    )


def iter_member_chunks(
    starts: np.ndarray, sizes: np.ndarray, chunk_size: int = 1 << 19
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `members` in chunks of about `chunk_size` positions, without splitting a range."""
    for chunk in runs(np.cumsum(sizes) // chunk_size):
        range_ids, positions = members(starts[chunk], sizes[chunk])
        yield range_ids + chunk.start, positions


def lists(values: pa.Array | np.ndarray, list_offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), values)


def flatten_lists(rows: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list array, treating null lists as empty."""
    return rows.flatten(), offsets(rows.value_lengths().fill_null(0).to_numpy())


def iter_consecutive_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.Table]:
    """Group consecutive rows by the numeric key in `column`, across batch boundaries."""
    chunks = (
        batch[rows] for batch in batches for rows in runs(batch[column].to_numpy())
    )
    for _, group in groupby(chunks, lambda chunk: chunk[column][0].as_py()):
        yield pa.Table.from_batches(group)


def binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary view of `values`, split at the element offsets in `bounds`."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. An idle worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices covering about `size` bytes each, without splitting a text."""
    return runs(np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // size)


def blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about `size` bytes in its `text` column."""
    yield from (
        batch[rows] for batch in batches for rows in block_slices(batch["text"], size)
    )
    release_memory()


class TokenizedTexts(NamedTuple):
    """The words of a text batch, flattened and dictionary-encoded as indices into `distinct`."""

    distinct: pa.Array
    index: np.ndarray
    per_text: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's bytes."""
        return hash_strings(self.distinct)[self.index]


def split_words(texts: pa.Array, trim: str = "") -> TokenizedTexts:
    """Split on ASCII whitespace and strip `trim` characters from each word. Nulls have no words."""
    word_chunks = []
    word_counts = np.zeros(len(texts), np.int64)
    for block in block_slices(texts):
        word_lists = pc.ascii_split_whitespace(texts[block].fill_null(""))
        words = (
            pc.ascii_trim(word_lists.flatten(), trim) if trim else word_lists.flatten()
        )
        non_empty = pc.greater(pc.binary_length(words), 0)
        word_chunks.append(words.filter(non_empty))
        text_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        word_counts[block] = np.bincount(text_indices, minlength=len(word_lists))
    encoded = (
        pa.chunked_array(word_chunks, texts.type).dictionary_encode().combine_chunks()
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
