"""Tests for periodic run detection using branching squares. The repetitive texts are synthetic."""

import hashlib
import random
import re
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelgraph.llm import periodic_runs, queries
from labelgraph.llm.suffix_array import SuffixArray
from tests.llm.support import documents, random_text, read, with_conflicting_columns
from tests.support import assert_rows_equal, to_row_multiset, collect_as_dicts

pytestmark = pytest.mark.side_by_side

SYMBOLS = st.lists(st.integers(1, 3), max_size=40).map(lambda symbols: [*symbols, 0])


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_words=12):
    """Find runs by brute force, trying periods in ascending order to keep each span's smallest."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        edges = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2)
        for start, end in edges[edges[:, 1] - edges[:, 0] >= period].tolist():
            periods.setdefault((start, end + period - start), period)
    runs = [(*span, period) for span, period in periods.items() if span[1] >= min_words]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_result(text, min_words=12):
    words = split_words(text)
    runs = reference_runs(words, min_words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )


def reference_summary(doc_id, text):
    runs, collapsed = reference_result(text)
    longest_run = max(runs, key=lambda run: run[1], default=None)
    hash_inputs = ("".join("%d,%d,%d\n" % run for run in runs), collapsed)
    return (
        doc_id,
        len(runs),
        *(
            (*longest_run, 1000 * longest_run[1] // longest_run[2])
            if runs
            else [None] * 4
        ),
        *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
    )


def fibonacci_text(n_words):
    previous, current = "a", "ab"
    while len(current) < n_words:
        previous, current = current, current + previous
    return " ".join(current[:n_words])


@given(SYMBOLS)
@settings(deadline=None)
def test_suffix_array_sorts_suffixes_and_excludes_largest_child_intervals(symbols):
    suffix_array = SuffixArray(np.array(symbols))
    suffixes = [symbols[i:] for i in range(len(symbols))]
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[i] for i in suffix_array.order] == sorted_suffixes
    common_prefixes = [
        commonprefix(pair) for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert suffix_array.lcp().tolist() == [0, *map(len, common_prefixes), 0]
    expected = []
    for prefix in set(map(tuple, filter(None, common_prefixes))):
        interval = [
            i
            for i, suffix in enumerate(sorted_suffixes)
            if tuple(suffix[: len(prefix)]) == prefix
        ]
        child_sizes = sorted(
            len([*g])
            for _, g in groupby(sorted_suffixes[i][len(prefix)] for i in interval)
        )
        expected += [
            (len(prefix), interval[0], interval[-1] + 1, size)
            for size in child_sizes[:-1]
        ]
    depth, left, right, start, end = suffix_array.smaller_children()
    assert sorted(zip(depth, left, right, end - start)) == sorted(expected)


@given(SYMBOLS)
@settings(deadline=None)
def test_branching_squares_match_brute_force(symbols):
    expected = {
        (start, period)
        for period in range(1, len(symbols))
        for start in range(len(symbols) - 2 * period)
        if len(commonprefix([symbols[start:], symbols[start + period :]])) == period
    }
    assert (
        set(zip(*periodic_runs.find_branching_squares(SuffixArray(np.array(symbols)))))
        == expected
    )


@given(
    st.lists(st.text("aab", max_size=60), min_size=1, max_size=4),
    st.sampled_from([2, 5, 12]),
)
@settings(deadline=None, max_examples=300)
def test_runs_match_brute_force_and_never_span_texts(strings, min_words):
    texts = [" ".join(string) for string in strings * 2]
    results = periodic_runs.find_runs_in_texts(pa.array(texts), min_words).to_pylist()
    for text, result in zip(texts, results, strict=True):
        assert to_row_multiset([result]) == to_row_multiset(
            [reference_result(text, min_words)]
        )


def test_nested_overlapping_and_tied_runs_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        fibonacci_text(3000),
        "x " * 11,
        "x " * 12,
        "x " * 12 + "y " * 12,
        "a A " * 6,
    ]
    texts += ["a\xa0a " * 12, "é\té\né\vé\fé\ré  " * 2]
    texts += [f"{random_text(1, period)} " * 2 for period in (5, 6)]
    for seed in range(150):
        text = random_text(seed, rng.randint(1, 4), vocabulary=3)
        for _ in range(3):
            text = f"{text} " * rng.randint(1, 4) + random_text(
                rng.random(), 2, vocabulary=3
            )
        texts.append(text)
    summaries_df = queries.summarize_runs(
        documents(spark, *enumerate(texts)).repartition(3)
    )
    assert_rows_equal(
        summaries_df, [reference_summary(*row) for row in enumerate(texts)]
    )


def test_collapsed_documents_preserves_texts_without_runs_and_avoids_shuffle(
    spark, tiny_dir
):
    collapsed_df = queries.collapsed_documents(spark, tiny_dir)
    expected = []
    for doc in read(tiny_dir, "documents").to_pylist():
        runs, text = reference_result(doc["text"])
        expected.append(doc | {"text": text if runs else doc["text"], "runs": runs})
    assert_rows_equal(collapsed_df, expected)
    assert (
        "Exchange" not in collapsed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_find_periodic_runs_keeps_edge_case_rows_and_scans_long_texts_fully(spark):
    repeat_unit = " ".join(map(str, range(200_000)))
    rows = [(1, None), (1, None), (None, ""), (2, " \n"), (3, "z " * 600_000)]
    docs_df = with_conflicting_columns(
        documents(spark, *rows, (4, f"start {repeat_unit} {repeat_unit}"))
    )
    result_df = periodic_runs.find_periodic_runs(
        docs_df.selectExpr("*", "1 AS runs", "2 AS found")
    )
    assert result_df.columns == [*docs_df.columns, "found", "runs", "collapsed"]
    assert_rows_equal(
        [
            (row["doc_id"], row["runs"], row["collapsed"])
            for row in collect_as_dicts(result_df)
        ],
        [(doc_id, [], "") for doc_id in (1, 1, None, 2)]
        + [
            (3, [(0, 600_000, 1)], "z"),
            (4, [(1, 400_000, 200_000)], f"start {repeat_unit}"),
        ],
    )


def test_remove_repeats_preserves_whitespace_and_edge_case_rows(spark):
    repetitive_text = " Title\n\n" + "\tsay it  again\n" * 200_000 + "\nThe end \n"
    rows = [(1, None), (1, None), (None, ""), (2, " \n"), (3, "no  loop\nhere ")]
    docs_df = with_conflicting_columns(documents(spark, *rows, (4, repetitive_text)))
    expected_df = documents(
        spark, *rows, (4, " Title\n\n\tsay it  again\n\nThe end \n")
    )
    assert_rows_equal(
        periodic_runs.remove_repeats(docs_df), with_conflicting_columns(expected_df)
    )


def test_remove_repeats_keeps_same_words_as_brute_force(spark, tiny_dir):
    nested_runs_df = documents(spark, (-1, fibonacci_text(500).replace("b ", "b\n")))
    output_docs = collect_as_dicts(queries.unlooped_documents(spark, tiny_dir))
    output_docs += collect_as_dicts(periodic_runs.remove_repeats(nested_runs_df))
    input_docs = read(tiny_dir, "documents").to_pylist() + collect_as_dicts(
        nested_runs_df
    )
    assert_rows_equal(
        [
            (doc["doc_id"], b" ".join(doc["text"].encode().split()).decode())
            for doc in output_docs
        ],
        [(doc["doc_id"], reference_result(doc["text"])[1]) for doc in input_docs],
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.summarize_runs(documents(spark)).collect() == []
    assert periodic_runs.remove_repeats(documents(spark)).collect() == []
