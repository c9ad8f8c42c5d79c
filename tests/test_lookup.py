"""Tests for name search, fuzzy matching and the entity linking steps that use them."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import levenshtein, struct

from labelgraph.operators import dictionary, linking, lookup, search, spelling
from labelgraph.operators.bounded_lookup import SynonymIndex
from labelgraph.queries import builds
from labelgraph.queries import linking as jobs
from labelgraph.sources.folders import Outputs
from tests.support import (
    assert_rows_equal,
    record_calls,
    column,
    make_df,
    read_rows,
    recorded,
    settings,
    table,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def diseases(spark, *names):
    return make_df(
        spark, "entity_type string, name string", *(("disease", name) for name in names)
    )


def lexicon(spark, *entries):
    return table(
        spark,
        "lexicon",
        *((curie, synonym, synonym, "disease") for curie, synonym in entries),
    )


def test_slicing_frequent_words_preserves_all_matches(spark):
    phrases = [
        " ".join(words) for n in (1, 2, 3) for words in combinations("abcdefg", n)
    ]
    synonyms_df = diseases(spark, *phrases).withColumnRenamed("name", "synonym")
    matches_df = lookup.word_matches(
        diseases(spark, *phrases, "b a", "a z"), synonyms_df, strings_per_slice=4
    )
    expected = [
        ("disease", name, synonym)
        for name in [*phrases, "b a", "a z"]
        for synonym in phrases
        if {*name.split()} <= {*synonym.split()}
        or {*synonym.split()} <= {*name.split()}
    ]
    assert_rows_equal(matches_df.distinct(), expected)


@pytest.mark.parametrize(("k", "prefix"), [(3, False), (1, True), (3, True), (8, True)])
def test_early_termination_scores_fewer_pairs_and_returns_same_candidates(
    spark, k, prefix
):
    rng = random.Random(5)
    common_words = ["syndrome", "type", "of", "acute"]

    def make_phrase(n_common, n_rare):
        rare_words = [
            "x" * rng.randint(1, 9) + str(rng.randrange(40)) for _ in range(n_rare)
        ]
        words = rng.choices(common_words, k=n_common) + rare_words
        return " ".join(rng.sample(words, len(words)))

    entries = [
        (f"D:{n % 900}", make_phrase(1 + n % 3, n % 50 and 1 + n % 2))
        for n in range(3000)
    ]
    lexicon_df = lexicon(
        spark, *entries, *(("D:1", f"one {n}") for n in range(9)), ("D:2", "one a b")
    )
    full_names = sorted({make_phrase(1 + n % 4, n % 5 == 0) for n in range(99)})
    names_df = diseases(
        spark,
        *{*full_names, *(name[:-1].strip() for name in full_names), "one", "of none"},
    )
    bounded_df = SynonymIndex(lexicon_df, 3).matches(names_df, k, prefix)
    exhaustive_df = lookup.match_concepts(names_df, lexicon_df, k, prefix)
    assert_rows_equal(
        *(lookup.rank_concepts(df, k, prefix) for df in (bounded_df, exhaustive_df))
    )
    n_bounded, n_exhaustive = (
        df.filter("name = 'syndrome'").count() for df in (bounded_df, exhaustive_df)
    )
    # The index was built for three candidates, so it prunes fewer pairs when k is larger.
    assert 0 < n_bounded < n_exhaustive / (30 if k <= 3 else 2)


def test_build_with_large_lexicon_uses_bounded_search_and_returns_same_pairs(
    spark, tiny_dir, monkeypatch
):
    expected = builds.pmda_indications(spark, tiny_dir).toArrow()
    monkeypatch.setattr(search, "LARGEST_ONE_PASS_LEXICON", 0)
    monkeypatch.delattr(lookup, "match_concepts")
    assert len(expected) > 0
    assert_rows_equal(builds.pmda_indications(spark, tiny_dir), expected)


def test_prefix_search_ranks_exact_then_prefix_then_word_matches(spark):
    lexicon_df = lexicon(
        spark,
        ("D:4", "Hay Fev"),
        ("D:3", "hay fever"),
        ("D:2", "fev, hay"),
        ("D:1", "hay"),
    )

    def get_ranked_curies(**options):
        return column(
            lookup.lookup_candidates(
                diseases(spark, "hay fev"), lexicon_df, **options
            ).orderBy("rank"),
            "curie",
        )

    assert get_ranked_curies(prefix=True) == ["D:4", "D:3", "D:2", "D:1"]
    assert get_ranked_curies(k=2) == ["D:4", "D:2"]


def test_spelling_suggestions_match_brute_force_levenshtein(spark):
    rng = random.Random(3)

    def apply_random_edit(text):
        pos = rng.randrange(len(text) + 1)
        return text[:pos] + rng.choice(["", "a", "z"]) + text[pos + rng.randrange(2) :]

    synonyms = [
        "".join(rng.choices("abcd", k=rng.randrange(6, 30))) for _ in range(200)
    ]
    names_df = diseases(
        spark,
        *{apply_random_edit(apply_random_edit(synonym)) for synonym in synonyms * 8},
    )
    lexicon_df = lexicon(
        spark, *((f"D:{n}", synonym) for n, synonym in enumerate(synonyms))
    )
    all_pairs_df = names_df.filter("length(name) >= 8").join(lexicon_df, "entity_type")
    best_match = F.min(
        struct(levenshtein("name", "synonym").alias("distance"), "curie", "synonym")
    )
    nearest_df = all_pairs_df.groupBy("entity_type", "name").agg(
        best_match.alias("best")
    )
    expected_df = nearest_df.select(
        "entity_type", "name", "best.curie", "best.synonym", "best.distance"
    )
    assert_rows_equal(spelling.suggest_spellings(names_df, lexicon_df), expected_df)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dictionary_matches_may_overlap_but_not_nest(spark, ansi):
    entries = [
        ("D:1", "a b"),
        ("D:2", "b c d"),
        ("D:3", "c"),
        ("D:4", None),
        ("D:5", "?"),
    ]
    texts_df = make_df(spark, "text string", "A b - c\xa0d, c", "?", None)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        mentions_df = dictionary.find_lexicon_mentions(
            texts_df, lexicon(spark, *entries)
        )
        assert_rows_equal(
            mentions_df.select("word_pos", "curie"),
            [(0, "D:1"), (1, "D:2"), (4, "D:3")],
        )


def test_link_entities_reports_status_for_each_failure_mode(spark):
    lexicon_df = lexicon(
        spark, ("D:1", "flu"), ("D:2", "bird flu"), ("D:3", "gout"), ("D:4", "mumps")
    )
    model = recorded(
        spark,
        ("verify_disease", "flu|flu", "true\n"),
        ("choose_disease", "flu", "D:2"),
        ("choose_disease", "bird flu", " D:1"),
        ("choose_disease", "gout", "D:1"),
        ("verify_disease", "mum|mumps", "TRUE"),
    )
    names_df = diseases(spark, "flu", "bird flu", "gout", "mum", "rash")
    links_df = linking.link_entities(
        names_df, lexicon_df, table(spark, "equivalences", ("D:1", "M:1")), model
    )
    assert_rows_equal(
        links_df.select("name", "final_id", "status"),
        [
            ("flu", "M:1", "ok"),
            ("bird flu", "M:1", "ok"),
            ("gout", None, "no_match"),
            ("mum", None, "not_normalized"),
            ("rash", None, "no_candidate"),
        ],
    )


def test_unresolved_rows_are_dropped_unless_keep_unresolved_is_set(spark):
    df = make_df(spark, "said string", "Flu!", "rash", None)
    candidates_df = lookup.lookup_candidates(
        lookup.get_distinct_names(df, disease="said"), lexicon(spark, ("D:1", "flu"))
    )
    assert_rows_equal(
        linking.resolve_concepts(df, "said", "disease", candidates_df),
        [("Flu!", "D:1", "flu")],
    )
    with_unresolved_df = linking.resolve_concepts(
        df, "said", "disease", candidates_df, keep_unresolved=True
    )
    assert_rows_equal(
        with_unresolved_df,
        [("Flu!", "D:1", "flu"), ("rash", None, None), (None, None, None)],
    )


def test_top_hit_lists_are_partitioned_by_source_and_report_unresolved_counts(
    spark, tiny_dir, out
):
    indications_df = jobs.top_hit_indications(spark, tiny_dir, out)
    assert {path.split("/")[-2] for path in indications_df.inputFiles()} == {
        "source=FDA",
        "source=EMA",
        "source=PMDA",
    }
    counts_df = Outputs(spark, out).read("unresolved_counts")
    assert_rows_equal(
        counts_df.selectExpr("source", "n_items - n_unresolved_diseases"),
        indications_df.groupBy("source").count(),
    )


def test_saved_list_is_renormalized_in_place(spark, tiny_dir, tmp_path, out):
    before_df = jobs.renormalize_edges(spark, tiny_dir, out)
    new_equivalences = [
        (row["curie"], "NEW:1", "new") for row in read_rows(tiny_dir, "equivalences")
    ]
    jobs.renormalize_saved(
        spark, write_tables(tmp_path / "later", equivalences=new_equivalences), out
    )
    after_df = Outputs(spark, out).read("renormalized_rows")
    assert_rows_equal(
        after_df.select("row_id", "drug_id"), before_df.select("row_id", "drug_id")
    )
    assert set(column(after_df, "curie_drug")) == {"NEW:1", None}


def test_bounded_search_filters_lexicon_before_shuffle(spark, monkeypatch):
    lexicon_df = lexicon(
        spark, ("D:a", "x7"), *((f"D:{n}", f"x{n} y{n} fever") for n in range(1000))
    )
    match_calls, score_calls = (
        record_calls(monkeypatch, lookup, f) for f in ("word_matches", "score_matches")
    )
    candidates_df = SynonymIndex(lexicon_df, 3).candidates(
        diseases(spark, "x7 fever"), 3
    )
    assert_rows_equal(candidates_df.select("rank", "curie"), [(1, "D:7"), (2, "D:a")])
    assert max(call[1].count() for call in match_calls + score_calls) < 10


def test_prefix_search_filters_prefixes_before_shuffle(spark, monkeypatch):
    synonyms_df = diseases(spark, *(f"x{n}fever" for n in range(1000))).toDF(
        "entity_type", "synonym"
    )
    join_calls = record_calls(monkeypatch, lookup, "attach")
    matches_df = lookup.prefix_matches(
        diseases(spark, "x7fev"), synonyms_df, screen=True
    )
    assert_rows_equal(matches_df, [("disease", "x7fev", "x7fever")])
    assert join_calls[0][0].count() < 10
