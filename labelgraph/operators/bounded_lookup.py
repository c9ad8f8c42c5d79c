"""Exact top-k name search with early termination for names made of common words.

A synonym of s words that contains a name's m words scores exactly m / s, and its edit distance is
at least the difference in length. Sorting a word's posting list shortest first therefore orders
its synonyms by best possible result. Each name is first joined only to the head of its rarest
word's posting list. If k concepts beat the bound for the next synonym, the search for that name
stops; only the remaining names scan further.

In prefix search, exact matches outrank prefix matches, which outrank all others. The three match
types therefore run in sequence, each for the names that still have fewer than k concepts.

Each search prefilters the lexicon, so it shuffles only the entries relevant to its names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    size,
    when,
)

from labelgraph.functions.text import word_set
from labelgraph.operators import lookup
from labelgraph.operators.joins import attach, apply_bloom_filter, union_tables
from labelgraph.operators.lookup import SYNONYM, WORD
from labelgraph.operators.ordering import first_row, top_k_per_key
from labelgraph.runtime import materialize, materialize_measured, side_by_side
from labelgraph.schemas import NAME_KEY

POSTINGS_PER_CANDIDATE = 2


def _heads(synonyms: DataFrame, head_length: int) -> DataFrame:
    """Return the head of each word's posting list, with `rank` and the full list's `count`."""
    postings = synonyms.withColumn("n_words", size(word_set("synonym")))
    postings = postings.withColumn("word", explode(word_set("synonym")))
    heads = top_k_per_key(
        postings, WORD, ["n_words", length("synonym"), "synonym"], head_length
    )
    return heads.join(postings.groupBy(WORD).count(), WORD)


def _explode_words(df: DataFrame, text_col: str) -> DataFrame:
    return df.select("entity_type", text_col, explode(word_set(text_col)).alias("word"))


def _with_rarest_word(names: DataFrame, heads: DataFrame) -> DataFrame:
    word_counts = attach(
        _explode_words(names, "name"),
        heads.filter("rank = 1").select(*WORD, "count"),
        WORD,
    )
    return first_row(word_counts, NAME_KEY, ["count", "word"]).dropna().drop("count")


def _filter_names_below_k(k: int, names: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the names that have fewer than `k` distinct concepts in `matches`."""
    counts = matches.select(*NAME_KEY, "curie").distinct().groupBy(NAME_KEY).count()
    return names.select(NAME_KEY).join(
        counts.filter(col("count") >= k), NAME_KEY, "left_anti"
    )


def _find_incomplete_searches(
    matches: DataFrame, next_postings: DataFrame, k: int
) -> DataFrame:
    """Return the names for which fewer than `k` concepts beat the bound set by `next_postings`."""
    n_name_words = size(word_set("name"))
    length_diff = when(
        col("n_words") >= n_name_words, length("synonym") - length("name")
    )
    bounds = next_postings.select(
        *NAME_KEY,
        (n_name_words / greatest("n_words", n_name_words)).alias("best_score"),
        coalesce(length_diff, lit(0)).alias("least_distance"),
    )
    beats_bound = expr(
        "score > best_score OR score = best_score AND distance < least_distance"
    )
    return _filter_names_below_k(
        k, bounds, attach(matches, bounds, NAME_KEY, "inner").filter(beats_bound)
    )


class SynonymIndex:
    """A reusable index of a lexicon's materialized synonyms and posting list heads.

    The heads are long enough for most searches of up to `k` candidates to terminate early. A
    search for more is still exact, but scans past the heads more often.
    """

    def __init__(self, lexicon: DataFrame, k: int):
        self._head_length = POSTINGS_PER_CANDIDATE * k
        self._entries = materialize(lookup.clean_lexicon(lexicon), "entries")
        self._synonyms = materialize(
            self._entries.select(SYNONYM).distinct(), "synonyms"
        )
        self._heads = materialize(
            _heads(self._synonyms, self._head_length + 1), "heads"
        )

    def _scored(self, pairs: DataFrame, k: int) -> DataFrame:
        entries = apply_bloom_filter(self._entries, pairs, SYNONYM)
        return materialize(lookup.score_matches(pairs, entries, k), "matches")

    def _holding(self, words: DataFrame) -> DataFrame:
        """Return synonyms that may contain any of `words`; `count` is an upper bound on how many."""
        return (
            apply_bloom_filter(_explode_words(self._synonyms, "synonym"), words, WORD)
            .groupBy(SYNONYM)
            .count()
        )

    def _made_of(self, words: DataFrame) -> DataFrame:
        return self._holding(words).filter(col("count") == size(word_set("synonym")))

    def _equal(self, names: DataFrame) -> DataFrame:
        return names.withColumn("synonym", col("name"))

    def _started(self, names: DataFrame) -> DataFrame:
        pairs = lookup.prefix_matches(
            names, self._synonyms, whole_words=True, screen=True
        )
        return materialize(pairs, "pairs")

    def _by_words(self, names: DataFrame, k: int) -> DataFrame:
        rarest_words, subset_candidates = side_by_side(
            names.sparkSession,
            lambda: materialize(_with_rarest_word(names, self._heads), "names"),
            lambda: materialize(
                self._made_of(_explode_words(names, "name")), "synonyms"
            ),
        )
        postings = attach(rarest_words, self._heads, WORD, "inner")
        in_head = col("rank") <= self._head_length
        contains_name = size(array_except(word_set("name"), word_set("synonym"))) == 0
        superset_pairs = postings.filter(in_head & contains_name).select(
            *NAME_KEY, "synonym"
        )
        subset_pairs = lookup.word_matches(
            names, subset_candidates, contained=~col("is_name")
        )
        initial_matches = self._scored(
            materialize(subset_pairs.union(superset_pairs), "pairs"), k
        )
        incomplete, n_incomplete = materialize_measured(
            _find_incomplete_searches(initial_matches, postings.filter(~in_head), k),
            "unfinished",
            count("*"),
        )
        if n_incomplete == 0:
            return initial_matches
        fallback_synonyms = self._holding(
            rarest_words.join(incomplete, NAME_KEY, "left_semi")
        )
        fallback_pairs = lookup.word_matches(
            incomplete, fallback_synonyms, contained=col("is_name")
        )
        return initial_matches.union(
            self._scored(materialize(fallback_pairs, "pairs"), k)
        )

    def matches(self, names: DataFrame, k: int, prefix: bool = False) -> DataFrame:
        """Return enough rows of `lookup.match_concepts` to rank each name's top `k` concepts."""
        names = materialize(names.select(NAME_KEY), "names")
        results = []
        for matcher in (self._equal, self._started) if prefix else ():
            results.append(self._scored(matcher(names), k))
            names = materialize(
                _filter_names_below_k(k, names, union_tables(results)), "names"
            )
        return union_tables([self._by_words(names, k), *results])

    def candidates(self, names: DataFrame, k: int, prefix: bool = False) -> DataFrame:
        """Return the same rows as `lookup.lookup_candidates`."""
        return lookup.rank_concepts(self.matches(names, k, prefix), k, prefix)
