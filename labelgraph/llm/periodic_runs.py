"""Detect periodic runs of words, such as repetition loops in generated text.

Every run ends in a branching square (Stoye and Gusfield, 2002): a tandem repeat whose two halves
are followed by different words. The longest common prefix (LCP) of their suffixes is exactly one
half, so they lie in different children of the LCP interval of that depth. It suffices to check, for
each suffix in the smaller children, whether the suffix `depth` words before or after it is also in
the interval. Rotating a square left for as long as it remains a square gives the maximal run.

Each task indexes a few megabytes of complete texts at a time. No shuffle is required.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    get,
    make_valid_utf8,
)

from labelgraph.llm import arrays
from labelgraph.llm.frames import limit_arrow_batch_size, unpack_row, pack_row
from labelgraph.llm.suffix_array import SuffixArray

MIN_WORDS = 12
RUNS_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
SPACE_AND_WORD_PATTERN = re.compile(r"[ \t-\r]*[^ \t-\r]*")


def find_branching_squares(suffix_array: SuffixArray) -> np.ndarray:
    """Return the starts and periods of all branching squares, possibly with duplicates."""
    children = suffix_array.smaller_children()
    squares = [np.zeros((2, 0), np.int64)]
    for child, ranks in arrays.iter_member_chunks(
        children.start, children.end - children.start
    ):
        depth, left, right, start, end = (values[child] for values in children)
        suffix = suffix_array.order[ranks]
        for candidate in (suffix - depth, suffix + depth):
            rank = suffix_array.rank[candidate]
            in_sibling = ((left <= rank) & (rank < start)) | (
                (end <= rank) & (rank < right)
            )
            matches = np.flatnonzero(in_sibling & (candidate >= 0))
            squares.append(
                np.stack(
                    [np.minimum(suffix[matches], candidate[matches]), depth[matches]]
                )
            )
    return np.hstack(squares)


def find_maximal_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return the starts, ends and smallest periods of the runs, sorted by start, then period."""
    suffix_array = SuffixArray(symbols)
    start, period = find_branching_squares(suffix_array)
    rotations = suffix_array.agreement(start, start + period, backwards=True)
    runs = np.stack([start - rotations, start + 2 * period, period])
    runs = runs[:, rotations + 2 * period >= min_length]
    runs = runs[:, np.lexsort(runs[::-1])]
    # Deduplicate by span: squares at multiples of a period extend to the same run.
    return runs[:, arrays.run_starts(runs[0] * len(symbols) + runs[1])]


def _find_runs_in_block(texts: pa.Array, min_words: int) -> pa.StructArray:
    words = arrays.split_words(texts)
    text_indices = words.owners()
    text_starts = arrays.offsets(words.per_text + 1)
    # Give each text its own alphabet and end sentinel so that no LCP interval spans two texts.
    symbols = np.repeat(
        np.arange(len(texts)) * (len(words.distinct) + 1), words.per_text + 1
    )
    word_positions = np.arange(len(text_indices)) + text_indices
    symbols[word_positions] += words.index + 1
    start, end, period = find_maximal_runs(symbols, min_words)

    run_offsets = start.searchsorted(text_starts)
    relative_start = start - np.repeat(text_starts[:-1], np.diff(run_offsets))
    fields = {"start": relative_start, "length": end - start, "period": period}
    runs = arrays.lists(pa.record_batch(fields).to_struct_array(), run_offsets)

    start_counts, end_counts = (
        np.bincount(bound, minlength=len(symbols)) for bound in (start + period, end)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[word_positions] == 0
    kept_offsets = word_positions[keep_mask].searchsorted(text_starts)
    kept_words = arrays.lists(
        words.distinct.cast(pa.string()).take(words.index[keep_mask]), kept_offsets
    )
    collapsed = pc.binary_join(kept_words, " ")
    return pa.record_batch({"runs": runs, "collapsed": collapsed}).to_struct_array()


def find_runs_in_texts(texts: pa.Array, min_words: int = MIN_WORDS) -> pa.StructArray:
    """Return the `runs` and `collapsed` form of each text in a non-empty array."""
    results = [
        _find_runs_in_block(texts[block], min_words)
        for block in arrays.block_slices(texts)
    ]
    arrays.release_memory()
    return pa.concat_arrays(results)


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add the periodic `runs` in each row's `text`, and the text `collapsed` to one period per run.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a `start`, a
    smallest `period` and a `length` of at least two periods and at least `min_words`, and cannot be
    extended in either direction. Runs may overlap or nest; those with the same start are sorted by
    period. `collapsed` drops every word that falls after the first period of any run and joins the
    rest with single spaces.

    A null or blank text has no runs and collapses to an empty string. Texts are searched in full,
    using about 300 bytes of memory per word. All rows are preserved, including duplicates and null
    ids, and empty input produces empty output. Existing `runs` or `collapsed` columns are replaced.
    """
    find_runs_udf = arrow_udf(
        lambda texts: find_runs_in_texts(texts, min_words), RUNS_SCHEMA
    )
    with_runs = limit_arrow_batch_size(docs).select(
        pack_row(), find_runs_udf("text").alias("found")
    )
    return unpack_row(with_runs.select("row", "found.*"), "runs", "collapsed")


def _collapse_repeats(text: str, runs: list[dict]) -> str:
    words = SPACE_AND_WORD_PATTERN.findall(text)
    keep_mask = np.ones(len(words), bool)
    for run in runs:
        keep_mask[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return "".join(compress(words, keep_mask))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Collapse every run in each row's `text` to its first period, preserving other formatting.

    Keeps the same words as `collapsed`. Words are dropped together with their leading whitespace,
    preserving paragraphs and indentation. Texts without runs, including null and blank ones, stay
    byte-identical. See `find_periodic_runs` for how long texts, duplicate rows, other columns and
    empty input are handled.
    """

    def collapse_texts(texts):
        runs_per_text = find_runs_in_texts(texts, min_words).field("runs").to_pylist()
        results = (
            _collapse_repeats(text.as_py(), runs) if runs else None
            for text, runs in zip(texts, runs_per_text)
        )
        return pa.array(results, pa.string())

    collapsed = arrow_udf(collapse_texts, "string")(make_valid_utf8("text"))
    return limit_arrow_batch_size(docs).withColumn("text", coalesce(collapsed, "text"))


def longest_run(runs: Column) -> Column:
    """Return the run with the most words (the first on ties), or null if there are no runs."""
    lengths = runs["length"]
    return get(runs, array_position(lengths, array_max(lengths)).cast("int") - 1)
