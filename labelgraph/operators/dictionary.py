"""Finding lexicon names in free text with joins, for lexicons too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    split,
    struct,
    substring_index,
    xxhash64,
)

from labelgraph.functions import prevent_filter_pushdown
from labelgraph.functions.text import sha256_hex, has_text, text_words
from labelgraph.operators.joins import attach
from labelgraph.schemas import DISEASE


def get_lexicon_phrases(lexicon: DataFrame, entity_type: str = DISEASE) -> DataFrame:
    """Each `phrase` that names a concept, with its smallest `curie` and their number."""
    phrase = prevent_filter_pushdown(array_join(text_words("synonym"), " "))
    return (
        lexicon.filter(col("entity_type") == entity_type)
        .select(phrase.alias("phrase"), "curie")
        .filter(has_text("phrase"))
        .distinct()
        .groupBy("phrase")
        .agg(F.min("curie").alias("curie"), count("*").alias("n_curies"))
    )


def _find_candidate_ngrams(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per text, the `runs` of words that have the opening and the length of some phrase.

    An opening is a phrase's first two words, or its only one.
    """
    lengths = (
        phrases.withColumn("opening", xxhash64(substring_index("phrase", " ", 2)))
        .groupBy("opening")
        .agg(collect_set(size(split("phrase", " "))).alias("lengths"))
    )
    two_words = concat("word", lit(" "), get("words", col("word_pos") + 1))
    openings = (
        texts.select("*", posexplode_outer("words").alias("word_pos", "word"))
        .withColumn("opening", explode(array(xxhash64("word"), xxhash64(two_words))))
        .select("text_key", "word_pos", "opening")
    )
    # An outer join, so that the many openings are never taken for the side to broadcast.
    return (
        attach(openings, lengths, ["opening"], "left")
        .withColumn("n_words", explode(coalesce("lengths", array())))
        .groupBy("text_key")
        .agg(collect_set(struct("word_pos", "n_words")).alias("runs"))
    )


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every `word_pos, n_words` at which a `phrase` occurs in rows of `text_key, words`.

    Phrases may have any length, yet only the few runs that could match are compared in full.
    """
    phrase = array_join(F.slice("words", col("word_pos") + 1, col("n_words")), " ")
    runs = (
        texts.join(_find_candidate_ngrams(texts, phrases), "text_key")
        .select(*texts.columns, inline("runs"))
        .filter("word_pos + n_words <= size(words)")
        .withColumn("phrase", phrase)
        .drop("words")
    )
    return attach(runs, phrases, ["phrase"], "inner")


def drop_nested_matches(matches: DataFrame) -> DataFrame:
    """The matches that do not lie wholly inside a longer one in the same text."""
    end = col("word_pos") + col("n_words")
    earlier = (
        Window.partitionBy("text_key")
        .orderBy("word_pos", desc("n_words"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reached = matches.withColumn("reached", coalesce(F.max(end).over(earlier), lit(0)))
    return reached.filter(end > col("reached")).drop("reached")


def find_lexicon_mentions(
    passages: DataFrame, lexicon: DataFrame, entity_type: str = DISEASE
) -> DataFrame:
    """One row per passage and lexicon name in its text. Equal texts are searched once."""
    keyed = passages.filter(has_text("text")).withColumn("text_key", sha256_hex("text"))
    texts = keyed.select("text_key", "text").dropDuplicates(["text_key"])
    found = find_phrases(
        texts.select("text_key", text_words("text").alias("words")),
        get_lexicon_phrases(lexicon, entity_type),
    )
    return attach(keyed, drop_nested_matches(found), ["text_key"], "inner").drop(
        "text_key"
    )
