"""Binary classifiers trained to reproduce the LLM's verdicts on link checks and drug tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    concat,
    expr,
    least,
    levenshtein,
    lit,
    right,
    size,
    substring_index,
    transform,
)

from labelgraph.functions.replies import parse_verdict
from labelgraph.functions.text import clean_name, sha256_hex, word_set
from labelgraph.learning.classifier import (
    TokenClassifier,
    is_held_out,
    hash_feature,
    tokens,
)
from labelgraph.operators.call_log import CALL_KEYS, get_latest_answers
from labelgraph.operators.joins import attach
from labelgraph.operators.lookup import SYNONYM, clean_lexicon

# Word suffixes indicate drug classes and disease types.
SUFFIX_LENGTH = 4


def build_verdict_examples(call_log: DataFrame, *tasks: str) -> DataFrame:
    """Return `task, request, verdict, held_out` for each request with a parseable verdict."""
    verdicts = get_latest_answers(call_log, *tasks).select(
        *CALL_KEYS, parse_verdict("response").alias("verdict")
    )
    return verdicts.filter("verdict IS NOT NULL").withColumn(
        "held_out", is_held_out(sha256_hex("request"))
    )


def add_link_features(pairs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add feature `tokens` to rows of `entity_type, name, label`.

    The features encode how the name and label differ, whether the lexicon maps the name to that
    label, and how many labels the name maps to.
    """
    entries = (
        clean_lexicon(lexicon)
        .groupBy(*SYNONYM, "label")
        .agg(F.min("curie").alias("_curie"))
    )
    label_counts = entries.groupBy(*SYNONYM).agg(
        least(F.count("*"), lit(3)).alias("_n_labels")
    )
    join_keys = {"entity_type": "entity_type", "name": "synonym"}
    enriched = attach(
        attach(pairs, entries, {**join_keys, "label": "label"}), label_counts, join_keys
    )

    label = clean_name("label")
    name_only = array_except(word_set("name"), word_set(label))
    label_only = array_except(word_set(label), word_set("name"))
    shared = array_intersect(word_set("name"), word_set(label))
    word_counts = [
        least(size(words), lit(3)) for words in (name_only, label_only, shared)
    ]
    summary = array(
        hash_feature("shape", "entity_type", *word_counts),
        hash_feature("overlap", *(count > 0 for count in word_counts)),
        hash_feature("edits", levenshtein("name", label, 3)),
        hash_feature("start", label.startswith(col("name"))),
        hash_feature(
            "listed",
            "entity_type",
            col("_curie").isNotNull(),
            "_n_labels",
            label == col("name"),
        ),
        hash_feature("namespace", substring_index("_curie", ":", 1)),
    )
    suffixes = transform(name_only, lambda word: right(word, lit(SUFFIX_LENGTH)))
    features = concat(
        summary,
        tokens("name", name_only),
        tokens("label", label_only),
        tokens("ending", suffixes),
    )
    return enriched.select(*pairs.columns, features.alias("tokens"))


def add_name_features(names: DataFrame) -> DataFrame:
    """Add feature `tokens` built from the words in `name` and their suffixes."""
    words = word_set("name")
    suffixes = transform(words, lambda word: right(word, lit(SUFFIX_LENGTH)))
    return names.withColumn(
        "tokens", concat(tokens("word", words), tokens("ending", suffixes))
    )


def train_verdict_classifier(examples: DataFrame, path: str) -> TokenClassifier:
    """Train a `verdict` classifier with balanced class weights, excluding the holdout set."""
    train_df = examples.filter("NOT held_out").withColumnRenamed("verdict", "target")
    return TokenClassifier.train(train_df, path, balanced=True)


def predict_verdicts(df: DataFrame, classifier: TokenClassifier) -> DataFrame:
    """Replace `tokens` with the `probability` of TRUE and the `predicted` verdict."""
    scored = classifier.score(df).withColumn("probability", col("probabilities")[1])
    return scored.withColumn("predicted", col("probability") >= 0.5).drop(
        "probabilities"
    )


def evaluate_verdicts(predictions: DataFrame) -> DataFrame:
    """Compute class counts, per-class recall and mean recall (balanced accuracy) for each task."""
    recalls = predictions.groupBy("task").agg(
        expr("count_if(verdict) AS n_true"),
        expr("count_if(NOT verdict) AS n_false"),
        expr("avg(int(predicted)) FILTER (WHERE verdict) AS recall_true"),
        expr("avg(int(NOT predicted)) FILTER (WHERE NOT verdict) AS recall_false"),
    )
    return recalls.withColumn("mean_recall", expr("(recall_true + recall_false) / 2"))
