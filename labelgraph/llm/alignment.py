"""Align the output of two tokenizers on the same text, for cross-tokenizer distillation.

When a token from A and a token from B end at the same byte offset, they match and close a group.
Long runs match one-to-one, with a constant shift between A's index and B's. The end offsets are
therefore compared at the current shift in windows that double in size, consuming whole runs at
once. On a mismatch, the lagging side advances until the offsets agree, which sets the new shift.

Texts are aligned within their partitions, a few megabytes at a time, with no shuffle.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, try_validate_utf8

from labelgraph.llm import arrays
from labelgraph.llm.frames import limit_arrow_batch_size
from labelgraph.llm.vocabularies import Vocabulary, prepend_space, load_vocabulary

FIRST_WINDOW = 4
TOKENS_PER_LANE = 32

ALIGNMENT = (
    "a_ids array<int>, b_ids array<int>, groups array<struct<a: int, b: int, end: int>>"
)


def _split_into_segments(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the arrays at sampled common boundaries into segments that can be scanned in parallel.

    Returns each segment's start index in A, start index in B and stop index in A.
    """
    a = np.arange(len(a_ends) - 1, -1, -TOKENS_PER_LANE)[::-1]
    b = b_ends.searchsorted(a_ends[a])
    is_shared = a_ends[a] == b_ends[b]
    a, b = (
        np.concatenate([[0], last_indices[is_shared] + 1]) for last_indices in (a, b)
    )
    return a[:-1], b[:-1], a[1:]


def match_token_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of common values in two increasing arrays with the same last value."""
    matches = np.full(len(a_ends), -1)
    a, b, stop = _split_into_segments(a_ends, b_ends)
    window = np.full(len(a), FIRST_WINDOW)
    while len(a):
        window = np.minimum(window, stop - a)
        segment_ids, a_indices = arrays.members(a, window)
        b_indices = a_indices + (b - a)[segment_ids]
        mismatches = np.flatnonzero(
            a_ends[a_indices] != b_ends.take(b_indices, mode="clip")
        )
        mismatches = mismatches[arrays.run_starts(segment_ids[mismatches])]
        misaligned = segment_ids[mismatches]
        next_a = a + window
        next_a[misaligned] = a_indices[mismatches]
        is_matched = a_indices < next_a[segment_ids]
        matches[a_indices[is_matched]] = b_indices[is_matched]
        a, b, window = next_a, b + next_a - a, 2 * window
        window[misaligned] = FIRST_WINDOW
        while len(misaligned):
            delta = a_ends[a[misaligned]] - b_ends[b[misaligned]]
            a[misaligned] += delta < 0
            b[misaligned] += delta > 0
            misaligned = misaligned[delta != 0]
        active = np.flatnonzero(a < stop)
        a = a[active]
        b = b[active]
        stop = stop[active]
        window = window[active]
    matched_indices = np.flatnonzero(matches >= 0)
    return matched_indices, matches[matched_indices]


def _decodes_to_texts(
    vocabulary: Vocabulary, ids: pa.ListArray, texts: pa.Array
) -> np.ndarray:
    tokens = pa.ListArray.from_arrays(
        ids.offsets, vocabulary.spellings.take(ids.values)
    )
    is_equal = pc.equal(
        pc.binary_join(tokens, b""), prepend_space(texts).cast(pa.binary())
    )
    return is_equal.to_numpy(zero_copy_only=False)


def _align_block(texts: pa.Array, vocabularies: list[Vocabulary]) -> pa.StructArray:
    texts = texts.fill_null("")
    encoded = [(vocabulary, vocabulary.encode(texts)) for vocabulary in vocabularies]
    is_valid = pc.binary_length(texts).to_numpy() > 0
    for vocabulary, ids in encoded:
        is_valid &= _decodes_to_texts(vocabulary, ids, texts)
    valid_indices = pa.array(np.arange(len(texts)), mask=~is_valid)
    (a_ids, a_offsets), (b_ids, b_offsets) = (
        arrays.flatten_lists(ids.take(valid_indices)) for _, ids in encoded
    )
    a_byte_offsets, b_byte_offsets = (
        arrays.offsets(pc.binary_length(vocabulary.spellings).take(ids).to_numpy())
        for vocabulary, ids in zip(vocabularies, (a_ids, b_ids))
    )
    a, b = match_token_boundaries(a_byte_offsets[1:], b_byte_offsets[1:])
    group_offsets = a.searchsorted(a_offsets)
    ends = {"a": (a + 1, a_offsets), "b": (b + 1, b_offsets)}
    ends["end"] = a_byte_offsets[a + 1] - 1, a_byte_offsets[a_offsets]
    groups = {
        name: (absolute_ends - np.repeat(offsets[:-1], np.diff(group_offsets))).astype(
            np.int32
        )
        for name, (absolute_ends, offsets) in ends.items()
    }
    columns = {
        "a_ids": arrays.lists(a_ids, a_offsets),
        "b_ids": arrays.lists(b_ids, b_offsets),
        "groups": arrays.lists(
            pa.record_batch(groups).to_struct_array(), group_offsets
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def align_texts(texts: pa.Array, a: Vocabulary, b: Vocabulary) -> pa.StructArray:
    """Return the token alignment for each text in a non-empty array."""
    alignments = [
        _align_block(texts[block], [a, b]) for block in arrays.block_slices(texts)
    ]
    arrays.release_memory()
    return pa.concat_arrays(alignments)


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Add an `alignment` column with `a_ids`, `b_ids` and `groups` for each space-prefixed `text`.

    The tokenizers are driver-local paths to byte-level `.json` files or SentencePiece models. A
    group ends after `a` tokens of A, `b` tokens of B and `end` bytes of the text, where the last
    tokens from both sides share a boundary. Special tokens are neither added nor recognised.

    Texts that are null, empty or do not round-trip byte for byte through both tokenizers get no
    tokens and no groups. Texts are never truncated. All rows are preserved, including duplicates
    and rows with a null id, and empty input produces empty output. An existing `alignment` column
    is replaced.
    """
    files = [(path, Path(path).read_bytes()) for path in (tokenizer_a, tokenizer_b)]
    # Workers reuse broadcast values across tasks, so the loaded tokenizers are cached there too.
    cache = docs.sparkSession.sparkContext.broadcast({"files": files})

    def align(texts):
        if "loaded" not in cache.value:
            cache.value["loaded"] = [
                load_vocabulary(*file) for file in cache.value["files"]
            ]
        return align_texts(texts, *cache.value["loaded"])

    alignment = arrow_udf(align, ALIGNMENT)(try_validate_utf8("text"))
    return limit_arrow_batch_size(docs).withColumn("alignment", alignment)
