"""Tests for detecting benchmark contamination in documents."""

import pyarrow.parquet as pq
import pytest

from labelgraph.llm import decontamination, queries, queries_sql
from labelgraph.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    documents,
    random_text,
    read,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.side_by_side

WORDS = random_text(1, 30).split()
WINDOW = " ".join(WORDS[:13])


def benchmark(spark, *rows):
    return make_df(spark, "item_id long, text string", *rows)


def assert_matches_brute_force(spark, data_dir):
    tables = {name: read(data_dir, name) for name in ("documents", "benchmark")}
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP, **tables)
    assert set(expected["contaminated"].to_pylist()) == {True, False}
    assert_rows_equal(queries.benchmark_overlap(spark, data_dir), expected)


def test_sample_matches_brute_force(spark, sample_dir):
    assert_matches_brute_force(spark, sample_dir)


def test_borderline_texts_and_short_items_match_brute_force(spark, tmp_path):
    items = [
        " ".join(WORDS),
        WINDOW,
        "Solo",
        "Éa, B",
        "p q r s t u",
        None,
        "?!",
        "z " * 14,
    ]
    items += [random_text(n, 6 + n % 12, vocabulary=2) for n in range(30)]
    texts = [WINDOW, WINDOW.upper().replace(" ", "_-\n")]
    texts += [" ".join(WORDS[:12]), " ".join(WORDS[18:])]
    texts += [f"{random_text(2, n)} {WINDOW}" for n in (1, 247, 248)] + [
        f"{WINDOW} x {WINDOW}"
    ]
    texts += [" ".join([*WORDS[:14], "x", *WORDS[15:]]), " ".join(reversed(WORDS))]
    texts += [
        "solo",
        "x SOLO.",
        "solos",
        "Éa b",
        "éa b",
        "Éa\xa0b",
        "q r s t u",
        "z " * 40,
    ]
    texts += [
        None,
        "",
        "...",
        *(random_text(-n, n, vocabulary=2) for n in range(40, 90)),
    ]
    pq.write_table(
        documents(spark, *enumerate(texts)).toArrow(), tmp_path / "documents.parquet"
    )
    pq.write_table(
        benchmark(spark, *enumerate(items, 9)).toArrow(), tmp_path / "benchmark.parquet"
    )
    assert_matches_brute_force(spark, tmp_path)


def test_shared_instruction_does_not_cause_join_explosion(spark, tmp_path, monkeypatch):
    joins_by_key = {}
    original_join = decontamination.salted_join

    def spy_join(left_df, right_df, key, spread_by):
        return joins_by_key.setdefault(
            key, original_join(left_df, right_df, key, spread_by)
        )

    monkeypatch.setattr(decontamination, "salted_join", spy_join)
    items = [f"{random_text(7, 20)} {random_text(-n, 15)}" for n in range(10, 110)]
    texts = [
        f"{random_text(n, n)} {random_text(7, 20)}" for n in range(300, 500)
    ] + items[:2]
    pq.write_table(
        documents(spark, *enumerate(texts)).toArrow(), tmp_path / "documents.parquet"
    )
    pq.write_table(
        benchmark(spark, *enumerate(items)).toArrow(), tmp_path / "benchmark.parquet"
    )
    assert_matches_brute_force(spark, tmp_path)
    assert joins_by_key["class"].count() < 5 * len(items) and joins_by_key[
        "shingle"
    ].count() < 10 * len(texts)


def test_lower_containment_threshold_matches_windows_with_one_changed_word(spark):
    edited_texts = [" ".join([*WORDS[:n], "x", *WORDS[n + 1 : 13]]) for n in range(13)]
    result = find_contamination(
        documents(spark, *enumerate(edited_texts)),
        benchmark(spark, (1, WINDOW)),
        ContaminationConfig(containment_percent=75),
    )
    expected = [(n, 13 * (n in (0, 1, 11, 12))) for n in range(13)]
    assert_rows_equal(result.select("doc_id", "n_hit"), expected)


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    rows = [(1, WINDOW), (1, WINDOW), (None, "no id")]
    rows += [
        (1, "clean"),
        (1, "clean"),
        (None, None),
        (2, f"{random_text(3, 300_000)} {WINDOW}"),
    ]
    docs = with_conflicting_columns(documents(spark, *rows))
    items = with_conflicting_columns(
        benchmark(spark, (5, WINDOW), (5, WINDOW), (None, "no id"))
    )
    assert_rows_equal(
        find_contamination(docs, items),
        [(1, 13, 13, ["5"], True), (1, 1, 0, [], False)] * 2
        + [
            (None, 2, 2, [], True),
            (None, 0, 0, [], False),
            (2, 300_013, 13, ["5"], False),
        ],
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.dtypes == docs.dtypes
    assert_rows_equal(clean_df.select("doc_id", "text"), rows[3:])


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_drops_no_rows_when_either_table_is_empty(spark, rows, items):
    assert_rows_equal(
        drop_contaminated(documents(spark, *rows), benchmark(spark, *items)), rows
    )
