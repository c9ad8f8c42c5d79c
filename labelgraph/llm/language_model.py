"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

All n-grams in the corpus are pre-aggregated within tasks and then hash-partitioned into shards,
so a frequent n-gram costs a task a single entry. Each shard stores a Bloom filter, plus exact
token counts for a unigram baseline. Small models are broadcast for scoring. Larger models stay
sharded, and the distinct n-grams of each text block are shuffled to the shards for lookup. Both
strategies produce the same scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from labelgraph.llm import arrays, bloom
from labelgraph.llm.frames import limit_arrow_batch_size
from labelgraph.runtime import materialize, materialize_measured

# The lowest bit of a key is set for unigrams and clear for higher-order n-grams.
SINGLE = np.uint64(1)
# Key of the end-of-text token, which is also prepended as context for the first word.
END = arrays.GOLDEN | SINGLE
KEYS_PER_COUNT = 6 << 20
TEXT_BYTES_PER_SHARD = 16 << 20
MAX_BROADCAST_BYTES = 192 << 20
BROADCAST_PIECE_BYTES = 16 << 20

KEYS = "shard int, upper binary, lower binary"
COUNTS = f"{KEYS}, counts binary"
BLOCKS = "doc_id long, text string, block long, line long"
QUESTIONS = f"{KEYS}, block long, line long"
ANSWERS = "block long, line long, shard int, levels binary, exact binary"
SHARDS = "shard int, tokens binary, counts binary, filter binary, n_tokens long, n_distinct long"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


class LanguageModel(NamedTuple):
    """Materialized model `shards` with their total token count, vocabulary size and byte size."""

    shards: DataFrame
    n_shards: int
    order: int
    n_tokens: int
    n_distinct: int
    n_bytes: int


@dataclass(frozen=True)
class SmoothingConfig:
    """Parameters for interpolating probability estimates across n-gram orders.

    `pseudocount` is added to every unigram count. The estimate for a context seen c times gets
    weight `trust * c / (c + patience)`, and the lower-order estimate gets the remaining weight.
    """

    pseudocount: float = 0.5
    trust: float = 0.5
    patience: float = 10.0


class NGrams(NamedTuple):
    """Hashed n-grams of a batch of texts: `keys[n - 1]` holds the n-gram ending at each position.

    Each text starts with an end-of-text token (where `places` is 0), used only as context.
    """

    keys: np.ndarray
    places: np.ndarray
    owners: np.ndarray

    def whole(self) -> np.ndarray:
        """Return a mask of the n-grams that do not cross a text boundary."""
        return self.places >= np.arange(len(self.keys))[:, None]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys and the inverse indices that map each key to them."""
        encoded = pa.array(self.keys.reshape(-1)).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().reshape(
            self.keys.shape
        )


def extract_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Lowercase ASCII letters, split on ASCII whitespace and hash all n-grams up to `order`."""
    words = arrays.split_words(pc.ascii_lower(texts))
    starts = arrays.offsets(words.per_text + 2)
    text_indices = np.repeat(np.arange(len(texts)), words.per_text + 2)
    keys = np.full((order, starts[-1]), END)
    keys[0, np.arange(len(words.index)) + 2 * words.owners() + 1] = (
        words.hashes() | SINGLE
    )
    for n in range(1, order):
        keys[n] = (
            arrays.mix(np.roll(keys[n - 1], 1) * arrays.GOLDEN + keys[0]) & ~SINGLE
        )
    return NGrams(keys, np.arange(starts[-1]) - starts[text_indices], text_indices)


def _decode_blobs(blobs: Iterable[pa.Scalar], dtype: type) -> np.ndarray:
    """Decode binary values as `dtype` and concatenate them into one array."""
    parts = [np.frombuffer(blob.as_buffer(), dtype) for blob in blobs]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _find_unigram_positions(keys: np.ndarray) -> np.ndarray:
    """Return the indices of the unigram keys."""
    return np.flatnonzero(keys & SINGLE)


def _encode_keys_by_shard(
    n_shards: int, keys: np.ndarray, **more: np.ndarray
) -> dict[str, pa.Array]:
    """Encode sorted `keys` and the per-key values in `more` as columns with one row per shard.

    The Bloom filter needs only the `lower` 32 bits of a key. The `upper` 32 bits are included for
    unigrams, whose counts must be exact.
    """
    shard_ids = arrays.below(keys, n_shards).astype(np.int32)
    starts = arrays.run_starts(shard_ids)
    unigram_idx = _find_unigram_positions(keys)
    offsets = np.append(starts, len(keys))
    upper = arrays.binary_slices(
        (keys[unigram_idx] >> 32).astype(np.uint32), unigram_idx.searchsorted(offsets)
    )
    columns = {"lower": keys.astype(np.uint32), **more}
    blobs = {
        name: arrays.binary_slices(values, offsets) for name, values in columns.items()
    }
    return {"shard": pa.array(shard_ids[starts]), "upper": upper, **blobs}


def _decode_shard_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode one shard's keys from `_encode_keys_by_shard`. Only unigrams keep their upper bits."""
    keys = _decode_blobs(rows["lower"], np.uint32).astype(np.uint64)
    keys[_find_unigram_positions(keys)] |= (
        _decode_blobs(rows["upper"], np.uint32).astype(np.uint64) << 32
    )
    return keys


def _count(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def flush_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(buffer)
        buffer.clear()
        arrays.release_memory()
        keys.sort()
        starts = arrays.run_starts(keys)
        keys, counts = keys[starts], np.diff(starts, append=len(keys)).astype(np.uint32)
        return pa.record_batch(_encode_keys_by_shard(n_shards, keys, counts=counts))

    buffer = []
    for block in arrays.blocks(batches):
        ngrams = extract_ngrams(block["text"], order)
        buffer.append(ngrams.keys[ngrams.whole() & (ngrams.places > 0)])
        if sum(map(len, buffer)) >= KEYS_PER_COUNT:
            yield flush_counts(buffer)
    if buffer:
        yield flush_counts(buffer)


def _build_shard(partial_counts: pa.Table, bits_per_entry: int) -> pa.Table:
    encoded = pa.array(_decode_shard_keys(partial_counts)).dictionary_encode()
    keys = encoded.dictionary.to_numpy()
    weights = _decode_blobs(partial_counts["counts"], np.uint32)
    counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
    unigram_idx = _find_unigram_positions(keys)
    unigram_idx = unigram_idx[np.argsort(keys[unigram_idx])]
    shard = {
        "shard": partial_counts["shard"][:1],
        "tokens": [keys[unigram_idx].tobytes()],
        "counts": [counts[unigram_idx].tobytes()],
        "filter": [bloom.build(keys, counts, bits_per_entry).tobytes()],
        "n_tokens": [counts[unigram_idx].sum()],
        "n_distinct": [len(unigram_idx)],
    }
    return pa.table(shard)


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    bits_per_entry: int = 12,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> LanguageModel:
    """Count all n-grams up to `order` in the full `text` of every row, including duplicates.

    A null or blank text contributes only its end-of-text token. Tokens are identified by 63-bit
    hashes. With 12 bits per entry, the false positive rate is about 1% per probe.
    """
    texts = limit_arrow_batch_size(docs).select("text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = order * text_bytes // text_bytes_per_shard + 1
    shards = (
        texts.mapInArrow(partial(_count, order, n_shards), COUNTS)
        .groupBy("shard")
        .applyInArrow(
            lambda partial_counts: _build_shard(partial_counts, bits_per_entry), SHARDS
        )
    )
    n_bytes = sum(octet_length(name) for name in ("tokens", "counts", "filter"))
    sums = (
        coalesce(F.sum(column), lit(0))
        for column in ("n_tokens", "n_distinct", n_bytes)
    )
    shards, totals = materialize_measured(shards, "language-model", struct(*sums))
    return LanguageModel(shards, n_shards, order, *totals)


def _load_shards(shards: pa.Table, shard_ids: Iterable[int]) -> tuple[np.ndarray, ...]:
    """Decode shards into sorted tokens, token counts, concatenated filters and filter offsets."""
    sort_idx = np.argsort(shards["shard"].to_numpy()).tolist()
    filters_by_shard = dict(zip(shards["shard"].to_pylist(), shards["filter"]))
    filters = [
        filters_by_shard.get(shard_id, pa.scalar(bytes(8))) for shard_id in shard_ids
    ]
    counts = _decode_blobs((shards["counts"][row] for row in sort_idx), np.int64)
    return (
        _decode_blobs((shards["tokens"][row] for row in sort_idx), np.uint64),
        counts.astype(np.min_scalar_type(counts.max(initial=0))),
        _decode_blobs(filters, np.uint64),
        arrays.offsets([blob.as_buffer().size // 8 for blob in filters]),
    )


def _lookup_keys(
    tables: tuple[np.ndarray, ...], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter level and, for unigrams, its exact count."""
    tokens, token_counts, filter_words, filter_offsets = tables
    unigram_idx = _find_unigram_positions(keys)
    unigram_idx = unigram_idx[np.argsort(keys[unigram_idx])]
    exact_counts = np.zeros(len(keys), np.int64)
    if len(tokens):
        nearest = tokens.searchsorted(keys[unigram_idx]) % len(tokens)
        exact_counts[unigram_idx] = token_counts[nearest] * (
            tokens[nearest] == keys[unigram_idx]
        )
    return bloom.read_levels(filter_words, filter_offsets, keys), exact_counts


class _Scorer(NamedTuple):
    """Computes per-text scores from n-gram counts."""

    order: int
    smoothing: SmoothingConfig
    denominator: float

    def scores(
        self,
        doc_ids: pa.Array,
        ngrams: NGrams,
        levels: np.ndarray,
        exact_counts: np.ndarray,
    ) -> pa.RecordBatch:
        """Score each text. `levels` aligns with `ngrams.keys`, `exact_counts` with its row 0."""
        counts = bloom.LEVEL_MIDPOINTS[levels]
        valid_mask = ngrams.whole()
        probability = (counts[0] + self.smoothing.pseudocount) / self.denominator
        for n in range(1, self.order):
            context_counts = np.roll(counts[n - 1], 1) * valid_mask[n]
            # Cap each count by its prefix and suffix counts to correct many false positives.
            counts[n] = np.minimum(counts[n], np.minimum(context_counts, counts[n - 1]))
            weight = self.smoothing.trust / (context_counts + self.smoothing.patience)
            probability = (
                weight * counts[n] + (1 - weight * context_counts) * probability
            )

        def sum_per_text(values: np.ndarray | int) -> np.ndarray:
            return np.bincount(ngrams.owners, values * (ngrams.places > 0))

        base_probability = (
            exact_counts + self.smoothing.pseudocount
        ) / self.denominator
        columns = {
            "doc_id": doc_ids,
            "n_tokens": sum_per_text(1).astype(np.int64),
            "n_known": sum_per_text(exact_counts > 0).astype(np.int64),
            "base_score": sum_per_text(np.log10(base_probability)),
            "score": sum_per_text(np.log10(np.minimum(probability, 1))),
        }
        return pa.record_batch(columns)


def _score_by_broadcast(
    texts: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    # Broadcast a few shards at a time so neither driver nor executors hold two copies of the model.
    sc = texts.sparkSession.sparkContext
    broadcasts = []
    shard_to_broadcast = np.full(model.n_shards, -1)
    shards_per_broadcast = (
        BROADCAST_PIECE_BYTES * model.n_shards // (model.n_bytes + 1) + 1
    )
    for rows in batched(model.shards.toLocalIterator(), shards_per_broadcast):
        shards = pa.Table.from_pylist([row.asDict() for row in rows])
        shard_to_broadcast[shards["shard"].to_numpy()] = len(broadcasts)
        broadcasts.append(sc.broadcast(_load_shards(shards, range(model.n_shards))))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.blocks(batches, arrays.BLOCK_BYTES // scorer.order):
            ngrams = extract_ngrams(block["text"], scorer.order)
            keys, inverse = ngrams.distinct()
            broadcast_ids = shard_to_broadcast[
                arrays.below(keys, len(shard_to_broadcast))
            ]
            levels = np.zeros(len(keys), np.uint8)
            exact_counts = np.zeros(len(keys), np.int64)
            for broadcast_id, broadcast in enumerate(broadcasts):
                key_idx = np.flatnonzero(broadcast_ids == broadcast_id)
                levels[key_idx], exact_counts[key_idx] = _lookup_keys(
                    broadcast.value, keys[key_idx]
                )
            yield scorer.scores(
                block["doc_id"], ngrams, levels[inverse], exact_counts[inverse[0]]
            )

    return texts.mapInArrow(score_partition, SCORES)


def _assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each text's `block` ID and its row index within that block (`line`)."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, block in enumerate(arrays.blocks(batches), first_block_id):
        with_block_id = block.append_column(
            "block", pa.array(np.full(len(block), block_id))
        )
        yield with_block_id.append_column("line", pa.array(np.arange(len(block))))


def _ask(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-shard requests for each chunk's distinct keys, tagged by block and first line."""
    for chunk in arrays.iter_consecutive_groups(batches, "stretch"):
        keys, _ = extract_ngrams(chunk["text"].combine_chunks(), order).distinct()
        requests = _encode_keys_by_shard(n_shards, np.sort(keys))
        for name in ("block", "line"):
            requests[name] = pa.repeat(chunk[name][0], len(requests["shard"]))
        yield pa.record_batch(requests)


def _process_shard_lookups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Process the lookup requests sorted after each shard row. Missing shards yield zeros."""
    loaded_shard_id, tables = None, None
    for batch in batches:
        for rows in arrays.runs(batch["shard"].to_numpy()):
            group = batch[rows]
            if group["shard"][0].as_py() != loaded_shard_id:
                loaded_shard_id = group["shard"][0].as_py()
                tables = _load_shards(
                    pa.table(group.filter(group["block"].is_null())), [loaded_shard_id]
                )
            requests = group.filter(group["block"].is_valid())
            keys = _decode_shard_keys(requests)
            levels, exact_counts = _lookup_keys(tables, keys)
            responses = {name: requests[name] for name in ("block", "line", "shard")}
            results = [
                ("levels", levels, "lower"),
                ("exact", exact_counts[_find_unigram_positions(keys)], "upper"),
            ]
            for name, values, key_column in results:
                offsets = arrays.offsets(
                    pc.binary_length(requests[key_column]).to_numpy() // 4
                )
                responses[name] = arrays.binary_slices(values, offsets)
            yield pa.record_batch(responses)


def _score_text_chunk(
    chunk: pa.Table, responses: pa.Table, scorer: _Scorer
) -> pa.RecordBatch:
    ngrams = extract_ngrams(chunk["text"].combine_chunks(), scorer.order)
    keys, inverse = ngrams.distinct()
    request_order = np.argsort(keys)
    responses = responses.sort_by("shard")
    levels = np.zeros(len(keys), np.uint8)
    exact_counts = np.zeros(len(keys), np.int64)
    levels[request_order] = _decode_blobs(responses["levels"], np.uint8)
    exact_counts[request_order[_find_unigram_positions(keys[request_order])]] = (
        _decode_blobs(responses["exact"], np.int64)
    )
    return scorer.scores(
        chunk["doc_id"].combine_chunks(),
        ngrams,
        levels[inverse],
        exact_counts[inverse[0]],
    )


def _score_by_shuffle(
    texts: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    def score_block(block, responses):
        block, responses = block.sort_by("line"), responses.sort_by("line")
        first_lines = responses["line"].to_numpy()
        chunk_slices = arrays.runs(
            first_lines.searchsorted(block["line"].to_numpy(), side="right")
        )
        return pa.Table.from_batches(
            _score_text_chunk(block[text_rows], responses[response_rows], scorer)
            for text_rows, response_rows in zip(
                chunk_slices, arrays.runs(first_lines), strict=True
            )
        )

    blocks = materialize(texts.mapInArrow(_assign_block_ids, BLOCKS), "blocks")
    # Build lookup requests without shuffling the texts. If a block spans file splits, each chunk
    # of that block issues its own requests.
    chunk_id = xxhash64("block", "_metadata.file_block_start").alias("stretch")
    build_requests = partial(_ask, model.order, model.n_shards)
    requests = (
        blocks.select("*", chunk_id)
        .drop("doc_id")
        .mapInArrow(build_requests, QUESTIONS)
    )
    responses = materialize(
        model.shards.unionByName(requests, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", asc_nulls_first("block"))
        .mapInArrow(_process_shard_lookups, ANSWERS),
        "answers",
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, SCORES)
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: SmoothingConfig = SmoothingConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Score each `doc_id, text` row, returning `doc_id, n_tokens, n_known, base_score, score`.

    `score` is the log10 probability of the full text, including its end-of-text token, under the
    n-gram model. `base_score` is the same under the exact unigram counts, and `n_known` counts the
    tokens seen in training. Null text is scored as empty. Null and duplicate IDs are preserved,
    and other columns are ignored. A model trained on an empty corpus has only the unknown token
    in its vocabulary, so every score is 0.
    """
    denominator = model.n_tokens + smoothing.pseudocount * (model.n_distinct + 1)
    score_fn = (
        _score_by_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    texts = limit_arrow_batch_size(docs).select(col("doc_id").cast("long"), "text")
    return score_fn(texts, model, _Scorer(model.order, smoothing, denominator))
