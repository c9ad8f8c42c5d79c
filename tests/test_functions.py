"""Tests for column expressions and row-level cleaning."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import levenshtein, to_json

from labelgraph.functions import replies, text, time
from labelgraph.operators import cleaning, mentions
from labelgraph.schemas import SchemaError
from tests.support import assert_rows_equal, column, make_df

CASES = {
    text.clean_name: {
        "Non-Hodgkin's lymphoma": "nonhodgkins lymphoma",
        " Sjögren / 2 ": "sjgren  2",
        "??": "",
    },
    text.normalize_whitespace: {" a\t\r\n b\x0b": "a b", "a\xa0 b": "a\xa0 b", "": ""},
    text.strip_markup: {
        "<p>a&amp;</p> b<br/>c": "a&amp; b c",
        "1 < 2 > 0 <>é<<": "1 0 <>é<<",
    },
    text.text_words: {"A\xa0b-c <i>d</i> --": ["a", "bc", "idi"], "!": []},
    text.parse_name_set: {"{'B', 'A', 'B', ''}": ["A", "B"], "set()": [], "[a]": ["a"]},
    replies.parse_verdict: {
        "true": True,
        "TRUE\n": True,
        "False": False,
        "yes": None,
        "TRUE.": None,
    },
    replies.strip_code_fence: {" ```json[1]``` ": "[1]", "a```b": "a```b"},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_expression_returns_expected_values(spark, function):
    cases = {**CASES[function], None: None}
    assert_rows_equal(
        make_df(spark, "x string", *cases).select("x", function("x")),
        list(cases.items()),
    )


def test_parse_strict_json_requires_single_complete_value(spark):
    cases = {
        '{"a": 1}': '{"a":1}',
        " [] ": "[]",
        '{"a": 1} ok': None,
        "1, 2": None,
        "1]": None,
        "": None,
    }
    parsed_col = to_json(replies.parse_strict_json(spark, "x"))
    assert_rows_equal(
        make_df(spark, "x string", *cases).select("x", parsed_col), list(cases.items())
    )


def test_edit_distance_matches_builtin_levenshtein(spark):
    words = ["", "a", "ab", "ba", "abab", "xaby"]
    pairs_df = make_df(
        spark, "a string, b string", *((a, b) for a in words for b in words)
    )
    assert pairs_df.filter(
        text.edit_distance("a", "b") != levenshtein("a", "b")
    ).isEmpty()


def test_render_template_substitutes_columns_and_preserves_special_characters(spark):
    df = make_df(spark, "a string, b string", ("{x}", "%s"))
    assert_rows_equal(
        df.select(text.render_template("5% {{of}} {a}{other}", other="b")),
        [("5% {of} {x}%s",)],
    )


def test_hour_and_month_truncation_use_utc(spark):
    df = make_df(spark, "at timestamp", datetime(2025, 6, 30, 23, 59, 59, 999999, UTC))
    truncated_df = df.select(time.utc_month("at"), time.floor_time("at", time.HOUR))
    assert_rows_equal(
        truncated_df, [("2025-06", datetime(2025, 6, 30, 23, tzinfo=UTC))]
    )


def test_drop_sentinels_is_case_sensitive_and_preserves_nulls(spark):
    df = make_df(spark, "id string", "ERROR", "Error", "", None)
    assert column(cleaning.drop_sentinels(df, "id", ["ERROR"]), "id") == [
        "Error",
        "",
        None,
    ]
    assert column(cleaning.drop_missing(df, "id"), "id") == ["ERROR", "Error"]


def test_clean_terms_revalidates_only_when_trim_is_enabled(spark):
    df = make_df(spark, "term string", "A-b", " None", "???", "ERROR", "Error", None)
    assert column(cleaning.clean_terms(df, "term"), "term") == ["ab", "error"]
    assert column(cleaning.clean_terms(df, "term", trim=False), "term") == [
        "ab",
        " none",
        "",
        "error",
    ]


def test_explode_mentions_preserves_empty_items(spark):
    df = make_df(
        spark, "disease_list string", "a|| b|", " None ", "LLM EXTRACTION ERROR", None
    )
    assert_rows_equal(
        mentions.explode_mentions(df), [(0, "a"), (1, ""), (2, " b"), (3, "")]
    )


def test_explode_list_literal_preserves_positions_and_preventative_flag(spark):
    df = make_df(spark, "x string", "['none', 'flu (preventative)',\xa0'a \nb']")
    exploded_df = mentions.explode_list_literal(df, "x").drop("x")
    assert_rows_equal(exploded_df, [(1, "FLU", True), (2, "AB", False)])


def test_pair_key_round_trip(spark):
    pairs_df = make_df(
        spark, "drug_id string, disease_id string", ("A:1", "B:2"), (None, "B:2")
    )
    keys_df = cleaning.with_pair_key(pairs_df).select("pair_key")
    assert_rows_equal(
        cleaning.split_pair_key(keys_df),
        [("A:1|B:2", "A:1", "B:2"), (None, None, None)],
    )


def test_conform_columns_renames_drops_indexes_and_reports_missing_columns(spark):
    raw_df = make_df(spark, "`Unnamed: 0.1` int, `drug ID` string", (0, "A:1"))
    assert cleaning.conform_columns(raw_df, {"drug ID": "drug_id"}).columns == [
        "drug_id"
    ]
    with pytest.raises(SchemaError, match="disease_id"):
        cleaning.conform_columns(raw_df, {}, keep=["disease_id"])
