"""A ranker trained to predict which candidate the LLM selects for a name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    floor,
    least,
    lit,
    substring_index,
)

from labelgraph.functions.text import clean_name, sha256_hex, strip_ascii
from labelgraph.learning.classifier import TokenClassifier, is_held_out, hash_feature
from labelgraph.operators.call_log import get_latest_answers
from labelgraph.operators.ordering import first_row
from labelgraph.schemas import NAME_KEY


def build_ranker_examples(candidates: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return the candidates of names with a valid LLM choice, adding `chosen_id` and `held_out`."""
    choices = get_latest_answers(call_log, "choose_drug", "choose_disease").select(
        substring_index("task", "_", -1), "request", strip_ascii("response")
    )
    is_valid = bool_or(col("curie") == col("chosen_id")).over(
        Window.partitionBy(*NAME_KEY)
    )
    examples = candidates.join(
        choices.toDF(*NAME_KEY, "chosen_id"), NAME_KEY
    ).withColumn("offered", is_valid)
    return (
        examples.filter("offered")
        .drop("offered")
        .withColumn("held_out", is_held_out(sha256_hex("name")))
    )


def add_candidate_features(candidates: DataFrame) -> DataFrame:
    """Add `tokens` encoding each candidate's namespace, match quality and relative rank."""
    namespace = substring_index("curie", ":", 1)
    rank_window = Window.partitionBy(*NAME_KEY).orderBy("rank")
    ties_with_first = col("score") == first("score").over(rank_window)
    seen_namespaces = collect_list(namespace).over(rank_window)
    is_first_in_namespace = array_position(seen_namespaces, namespace) == col("rank")
    features = array(
        hash_feature("namespace", "entity_type", namespace),
        hash_feature(
            "after", namespace, first(namespace).over(rank_window), ties_with_first
        ),
        hash_feature("rank", least("rank", lit(5))),
        hash_feature("score", "match_kind", floor(col("score") * 5)),
        hash_feature("standing", ties_with_first, is_first_in_namespace),
        hash_feature("preferred name", clean_name("label") == col("name")),
    )
    return candidates.withColumn("tokens", features)


def train_ranker(examples: DataFrame, path: str) -> TokenClassifier:
    """Train a classifier to predict whether a candidate is chosen, excluding the holdout set."""
    train_df = examples.filter("NOT held_out").withColumn(
        "target", expr("curie = chosen_id")
    )
    return TokenClassifier.train(train_df, path)


def select_top_candidates(
    candidates: DataFrame, classifier: TokenClassifier
) -> DataFrame:
    """Return the highest-probability candidate for each name. Requires a `tokens` column."""
    selected = first_row(
        classifier.score(candidates), NAME_KEY, [-col("probabilities")[1], "rank"]
    )
    return selected.drop("probabilities")


def evaluate_ranker(examples: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count how often the ranker and the first-candidate baseline match the LLM's choice."""
    is_correct = (col("curie") == col("chosen_id")).alias("right")
    results = predictions.select(lit("learned").alias("method"), is_correct).union(
        examples.filter("rank = 1").select(lit("first_candidate"), is_correct)
    )
    return results.groupBy("method").agg(
        count("*").alias("n_names"), count_if("right").alias("n_right")
    )
