"""Pack documents into training sequences in order, choosing the lowest-cost cuts.

Cutting the token stream has no penalty between documents, a small penalty between sentences, and a
larger one within long sentences. Dynamic programming finds the cuts that minimize padding plus
penalties. Runs of a few megabytes of consecutive documents are packed independently, at the cost
of one partially filled sequence in several hundred.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    rpad,
    struct,
    xxhash64,
)

from labelgraph.llm import arrays
from labelgraph.llm.frames import limit_arrow_batch_size
from labelgraph.llm.histogram import RANGE_BYTES, KeyHistogram
from labelgraph.llm.sharding import document_size
from labelgraph.llm.tokenizing import CachedEncoder

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence length, end-of-document token id and cut penalties (in padding tokens).

    A sentence may be cut only at multiples of `phrase_tokens` tokens.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    phrase_penalty: int = 64
    phrase_tokens: int = 64
    run_bytes: int = RANGE_BYTES


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost cuts from the first to the last of the ascending `positions`.

    A sequence from i to j costs its padding, `window - (positions[j] - positions[i])`, plus
    `penalties[j]`. The best i for j is therefore the one within the window that minimizes
    `cost[i] + positions[i]`. A monotonic queue tracks this sliding-window minimum.
    """
    predecessors = [0]
    queue = deque([(positions[0], 0)])
    for j in range(1, len(positions)):
        while positions[j] - positions[queue[0][1]] > window:
            queue.popleft()
        min_score, i = queue[0]
        predecessors.append(i)
        score = min_score + window + penalties[j]
        while queue and queue[-1][0] >= score:
            queue.pop()
        queue.append((score, j))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[j] for j in reversed(cut_indices)]


def _find_candidate_cuts(
    doc_starts: np.ndarray, sentence_starts: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return all allowed cut positions in the token stream and their penalties."""
    boundaries = np.sort(np.concatenate([doc_starts, sentence_starts]))
    step = min(config.phrase_tokens, config.window)
    cuts_per_sentence = -(-np.diff(boundaries, append=boundaries[-1] + 1) // step)
    cut_offsets = arrays.offsets(cuts_per_sentence)
    phrase_indices = np.arange(cut_offsets[-1]) - np.repeat(
        cut_offsets[:-1], cuts_per_sentence
    )
    positions = np.repeat(boundaries, cuts_per_sentence) + step * phrase_indices
    penalties = np.where(
        phrase_indices > 0, config.phrase_penalty, config.sentence_penalty
    )
    penalties[positions.searchsorted(doc_starts)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_run(
    docs: pa.Table,
    encoder: CachedEncoder,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    token_ids, doc_starts = encoder.encode(docs["text"].combine_chunks())
    sentence_starts = encoder.sentence_starts(token_ids)
    sentence_starts += doc_starts[1:].searchsorted(sentence_starts, side="right")
    stream = np.insert(token_ids, doc_starts[1:], config.end_id).astype(
        TOKEN_ID_DTYPE, copy=False
    )
    doc_starts = doc_starts + np.arange(len(doc_starts))
    cuts = np.array(
        choose_cuts(
            *_find_candidate_cuts(doc_starts, sentence_starts, config), config.window
        )
    )

    boundaries = np.union1d(doc_starts, cuts)
    piece_starts = boundaries[:-1]
    doc_indices = doc_starts.searchsorted(piece_starts, side="right") - 1
    sequence_indices = cuts.searchsorted(piece_starts, side="right") - 1
    columns = {
        "doc_id": docs["doc_id"].combine_chunks().take(doc_indices),
        "start": piece_starts - doc_starts[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(doc_starts)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": piece_starts - cuts[sequence_indices],
        "ids": arrays.binary_slices(stream, boundaries),
    }
    return pa.record_batch(columns)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize `docs` (`doc_id, text`), split them into pieces and assign each to a sequence.

    `tokenizer_path` points to a `tokenizers` file on the driver. Each piece holds `length` of its
    document's `doc_tokens` tokens, beginning at `start`, as little-endian 32-bit `ids`, and is
    placed at `offset` in its sequence. Sequence ids increase with `doc_id` but are not contiguous.
    The result is independent of input partitioning, unless duplicates of one row fill many runs.

    A null or empty text produces only the end-of-document token. Null ids sort first. Every row is
    packed, including duplicates, and other columns are ignored. A special token that appears
    literally in a text is encoded to the id the tokenizer defines for it. Texts are never truncated
    and span as many sequences as needed. Ties in cost are broken in favor of the later cut. Empty
    input produces empty output.
    """
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text("utf-8")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_ids = {}
        for run in arrays.iter_consecutive_groups(batches, "run"):
            if "encoder" not in tokenizer_broadcast.value:
                tokenizer_broadcast.value["encoder"] = CachedEncoder(
                    tokenizer_broadcast.value["json"]
                )
            range_id = run["range"][0].as_py()
            first_sequence_id = next_sequence_ids.get(range_id, range_id << 32)
            pieces = _pack_run(
                run, tokenizer_broadcast.value["encoder"], config, first_sequence_id
            )
            next_sequence_ids[range_id] = pieces["sequence_id"][-1].as_py() + 1
            yield pieces
            arrays.release_memory()

    texts = docs.select(col("doc_id").cast("long"), "text")
    sort_keys = [col("doc_id"), xxhash64("text")]
    histogram = KeyHistogram(texts, sort_keys, document_size(), config.run_bytes)
    histogram.refine()
    run_id = col("range").cast("long") * 2**32 + floor(col("offset") / config.run_bytes)
    sorted_docs = histogram.exchange().select(
        "row.doc_id",
        make_valid_utf8("row.text").alias("text"),
        "range",
        run_id.alias("run"),
    )
    return limit_arrow_batch_size(sorted_docs).mapInArrow(pack_partition, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence: `sequence_id`, piece `lengths`, and `ids` padded to `window`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        token_ids,
        TOKEN_ID_DTYPE.itemsize * window,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id", col("parts.length").alias("lengths"), padded_ids.alias("ids")
        )
    )
