"""A BIO tagger trained to reproduce the LLM's disease mention extraction.

Each word is tagged as beginning, inside or outside a mention. Features include dictionary matches
and context words, so the tagger learns both to skip diseases that are only mentioned incidentally
and to find names missing from the lexicon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    regexp_replace,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from labelgraph.functions.text import (
    clean_name,
    normalize_unicode_whitespace,
    split_words,
)
from labelgraph.learning.classifier import TokenClassifier, hash_feature
from labelgraph.operators.context import with_request_key
from labelgraph.operators.dictionary import (
    find_phrases,
    get_lexicon_phrases,
    drop_nested_matches,
)
from labelgraph.operators.joins import attach
from labelgraph.operators.mentions import is_answered, parse_mentions
from labelgraph.runtime import materialize

OUTSIDE, BEGINS, CONTINUES = range(3)

TEXT_KEY_COLUMNS = ["relation", "request_key"]
HTML_TAG_PATTERN = r"</?[A-Za-z][^<>]*+>"
SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?]) "


def _with_tags(sentences: DataFrame, matches: DataFrame, output_col: str) -> DataFrame:
    """Add an array of BIO tags from `matches`, one per word up to the end of the last match."""

    def span_to_tags(span: Column, index: Column) -> Column:
        prev_end = coalesce(get("spans", index - 1)["end"], lit(0))
        start = greatest(span["start"], prev_end)
        first_tag = when(start == span["start"], BEGINS).otherwise(CONTINUES)
        rest = array_repeat(lit(CONTINUES), span["end"] - start - 1)
        return concat(
            array_repeat(lit(OUTSIDE), start - prev_end), array(first_tag), rest
        )

    span = expr("struct(word_pos AS start, word_pos + n_words AS `end`)")
    tags = (
        drop_nested_matches(matches)
        .groupBy("text_key")
        .agg(sort_array(collect_list(span)).alias("spans"))
        .select("text_key", flatten(transform("spans", span_to_tags)).alias(output_col))
    )
    return sentences.join(tags, "text_key", "left")


def _tag(tags_col: str, position: Column) -> Column:
    return coalesce(get(tags_col, position), lit(OUTSIDE))


def split_sentences(passages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Split each distinct text into sentences.

    Each row has raw tokens in `pieces`, cleaned tokens in `words` and lexicon tags in `listed`.
    """
    plain_text = normalize_unicode_whitespace(
        regexp_replace("text", HTML_TAG_PATTERN, " ")
    )
    tokenized = (
        passages.dropDuplicates(TEXT_KEY_COLUMNS)
        .select(
            *TEXT_KEY_COLUMNS,
            posexplode(split(plain_text, SENTENCE_BOUNDARY_PATTERN)).alias(
                "number", "sentence"
            ),
        )
        .withColumn("text_key", concat_ws("/", "request_key", "relation", "number"))
        .withColumn(
            "pieces", F.filter(split("sentence", " "), lambda p: clean_name(p) != "")
        )
        .withColumn("words", split_words(clean_name("sentence")))
    )
    sentences = materialize(tokenized.drop("number", "sentence"), "sentences")
    return _with_tags(
        sentences, find_phrases(sentences, get_lexicon_phrases(lexicon)), "listed"
    )


def _build_word_features(sentences: DataFrame) -> DataFrame:
    """Explode sentences into one row per `word`, with its position `at` and feature `tokens`."""
    position = col("at")

    def word_at(offset: int) -> Column:
        return get("words", position + offset)

    def punct_at(offset: int) -> Column:
        last_char = right(get("pieces", position + offset), lit(1))
        return when(last_char.isin(*",.:;"), last_char)

    lexicon_tag = _tag("listed", position)
    opening_words = array_join(F.slice("words", 2, 2), " ")
    features = array(
        *(hash_feature(f"word {offset}", word_at(offset)) for offset in (-2, -1, 0, 1)),
        hash_feature("pair", word_at(-1), word_at(0)),
        hash_feature("ending", right("word", lit(4))),
        hash_feature("marks", punct_at(-1), punct_at(0)),
        hash_feature("listed", lexicon_tag, _tag("listed", position + 1)),
        hash_feature(
            "listed after",
            lexicon_tag,
            punct_at(-1),
            when(punct_at(-1).isNull(), word_at(-1)),
        ),
        hash_feature("first word", get("words", 0)),
        hash_feature("opening", "relation", opening_words),
    )
    words = sentences.select("*", posexplode("words").alias("at", "word"))
    return words.withColumn("tokens", features)


def train_tagger(
    sentences: DataFrame, extractions: DataFrame, path: str
) -> TokenClassifier:
    """Train the tagger on texts that have an LLM-generated `disease_list` in `extractions`."""
    answers = (
        extractions.filter(is_answered())
        .select(*TEXT_KEY_COLUMNS, "disease_list")
        .distinct()
    )
    phrase = array_join(split_words("disease_name"), " ")
    mentions = parse_mentions(answers).select(*TEXT_KEY_COLUMNS, phrase.alias("phrase"))
    train_df = sentences.join(answers, TEXT_KEY_COLUMNS, "left_semi")
    matches = find_phrases(train_df, mentions.select("phrase").distinct())
    labeled = _with_tags(
        train_df, matches.join(mentions, mentions.columns, "left_semi"), "truth"
    )
    examples = _build_word_features(labeled).withColumn(
        "target", _tag("truth", col("at"))
    )
    return TokenClassifier.train(examples, path, n_classes=3)


def tag_mentions(
    passages: DataFrame, sentences: DataFrame, classifier: TokenClassifier
) -> DataFrame:
    """Return one row per passage and distinct `disease_name` tagged in its sentences."""
    words = _build_word_features(sentences).select(
        *TEXT_KEY_COLUMNS, "text_key", "at", "word", "tokens"
    )
    scored = classifier.score(words)
    probs = col("probabilities")
    mention_words = scored.filter(probs[OUTSIDE] < 0.5)
    sentence_window = Window.partitionBy("text_key").orderBy("at")
    is_adjacent = lag("at").over(sentence_window).eqNullSafe(col("at") - 1)
    flagged = mention_words.withColumn(
        "begins", (probs[BEGINS] >= probs[CONTINUES]) | ~is_adjacent
    )
    numbered = flagged.withColumn("mention", count_if("begins").over(sentence_window))
    name = array_join(sort_array(collect_list(struct("at", "word")))["word"], " ")
    mentions = numbered.groupBy(*TEXT_KEY_COLUMNS, "text_key", "mention").agg(
        name.alias("disease_name")
    )
    return attach(
        passages,
        mentions.select(*TEXT_KEY_COLUMNS, "disease_name").distinct(),
        TEXT_KEY_COLUMNS,
        "inner",
    )


def extract_mentions(
    passages: DataFrame, lexicon: DataFrame, model_path: str
) -> DataFrame:
    """Extract disease mentions from new passages with a saved tagger, without calling an LLM."""
    keyed = with_request_key(passages)
    classifier = TokenClassifier.load(passages.sparkSession, model_path)
    return tag_mentions(keyed, split_sentences(keyed, lexicon), classifier).drop(
        "request_key"
    )


def evaluate_mentions(predicted: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 over distinct `passage_id, disease_name` pairs."""
    keys = ["passage_id", "disease_name"]
    combined = predicted.selectExpr(*keys, "true AS predicted").union(
        actual.selectExpr(*keys, "false")
    )
    pairs = combined.groupBy(*keys).agg(
        F.max("predicted").alias("said"), (~F.min("predicted")).alias("real")
    )
    return pairs.selectExpr(
        "count_if(said) AS n_predicted",
        "count_if(real) AS n_extracted",
        "try_divide(count_if(said AND real), count_if(said)) AS precision",
        "try_divide(count_if(said AND real), count_if(real)) AS recall",
        "try_divide(2 * count_if(said AND real), count_if(said) + count_if(real)) AS f1",
    )
