"""Group near-duplicate documents by SimHash fingerprint (Charikar, 2002).

Texts are read once and never shuffled. Identical fingerprints collapse into one node, so exact
duplicates add no further cost, and `pivots` finds every link between distinct fingerprints.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lower, lpad

from labelgraph.llm import arrays
from labelgraph.llm.components import connected_components
from labelgraph.llm.frames import limit_arrow_batch_size, row_key, drop_rejected_rows
from labelgraph.llm.pivots import PivotSearchConfig, find_links_within_radius
from labelgraph.operators.joins import attach
from labelgraph.runtime import materialize

SHINGLE_WORDS = 3
SEED = 42
# Bit votes are summed in four 16-bit counters per uint64. The batch size below prevents overflow.
COUNTER_BITS = 16
COUNTER_LSB_MASK = np.uint64(0x0001_0001_0001_0001)
SHINGLES_PER_BATCH = 1 << 15


def _hash_shingles(
    words: arrays.TokenizedTexts, starts: np.ndarray, text_ends: np.ndarray, width: int
) -> np.ndarray:
    """Compute XXH64 of the `width`-word shingle at each start, truncated at the end of its text."""
    vocabulary = words.distinct.cast(pa.binary())
    parts = (
        vocabulary.take(
            pa.array(words.index.take(indices, mode="clip"), mask=indices >= text_ends)
        )
        for indices in (starts + shift for shift in range(width))
    )
    shingles = pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
    hashes = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(SEED)
    )
    return np.fromiter(hashes, np.uint64, len(starts))


def _fingerprint_block(texts: pa.Array, width: int) -> np.ndarray:
    words = arrays.split_words(pc.ascii_lower(texts))
    offsets = arrays.offsets(words.per_text)
    n_shingles = np.maximum(words.per_text - width + 1, words.per_text > 0)
    all_text_ids, all_starts = arrays.members(offsets[:-1], n_shingles)
    votes = np.zeros((len(texts), 64), np.int64)
    for i in range(0, len(all_starts), SHINGLES_PER_BATCH):
        text_ids, starts = (
            x[i : i + SHINGLES_PER_BATCH] for x in (all_text_ids, all_starts)
        )
        hashes = _hash_shingles(words, starts, offsets[text_ids + 1], width)
        run_starts = arrays.run_starts(text_ids)
        for bit in range(COUNTER_BITS):
            sums = np.add.reduceat((hashes >> bit) & COUNTER_LSB_MASK, run_starts)
            votes[text_ids[run_starts], bit::COUNTER_BITS] += sums.view("<u2").reshape(
                len(sums), -1
            )
    return np.packbits(2 * votes > n_shingles[:, None], bitorder="little").view("<i8")


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute the SimHash (bitwise majority of shingle hashes) of each of one or more texts."""
    blocks = [
        _fingerprint_block(texts[rows], shingle_words)
        for rows in arrays.block_slices(texts)
    ]
    arrays.release_memory()
    return pa.array(np.concatenate(blocks))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def group_fingerprints(
    fingerprinted: DataFrame, config: PivotSearchConfig = PivotSearchConfig()
) -> DataFrame:
    """Add `component_id`, the smallest connected id, to materialized `doc_id, fingerprint` rows."""
    nodes = fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = materialize(nodes, "nodes")
    roots = connected_components(find_links_within_radius(nodes, config)).toDF(
        "fingerprint", "root"
    )
    root = coalesce("root", "fingerprint")
    with_roots = nodes.join(roots, "fingerprint", "left").withColumn("root", root)
    min_ids = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labeled = attach(with_roots, min_ids, ["root"], "inner").select(
        "fingerprint", "component_id"
    )
    return attach(fingerprinted, labeled, ["fingerprint"])


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    simhash_udf = arrow_udf(lambda texts: fingerprints(texts, shingle_words), "long")
    fingerprinted = limit_arrow_batch_size(docs).select(
        "doc_id", simhash_udf("text").alias("fingerprint"), *extra_cols
    )
    return materialize(fingerprinted, "fingerprints")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: PivotSearchConfig = PivotSearchConfig(),
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for each row of `docs` (`doc_id, text`).

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_words` words
    votes once per occurrence, with no limit on text length; a shorter text is a single shingle.
    A tied vote leaves the bit at 0. `component_id` is the smallest id in the connected component,
    and the link search is exact.

    A null or blank text has fingerprint 0 and is linked like any other. Grouping depends only on
    the text: duplicate rows get the same result, and a row with a null id still joins its group.
    `component_id` is null only if every id in the group is null. An empty input gives an empty
    result, and other columns are ignored.
    """
    return group_fingerprints(_fingerprint_documents(docs, shingle_words), config)


def drop_fingerprint_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: PivotSearchConfig = PivotSearchConfig(),
) -> DataFrame:
    """Keep the full rows whose `doc_id` equals their `component_id` in `simhash_groups`.

    Null and blank texts share one group, and long texts are not truncated. All rows that share
    their group's smallest id are kept, as are all rows of a group with only null ids. An empty
    input gives an empty result.
    """
    groups = group_fingerprints(
        _fingerprint_documents(docs, shingle_words, row_key()), config
    )
    return drop_rejected_rows(
        docs, groups.filter("doc_id IS DISTINCT FROM component_id")
    )
