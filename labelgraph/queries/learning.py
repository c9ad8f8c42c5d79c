"""Jobs that train a model, evaluate it on a held-out set and return the held-out predictions.

Each job writes its model, `predictions` and `quality`.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from labelgraph.learning import ranker, repurposing, tagger, verdicts
from labelgraph.learning.classifier import is_held_out
from labelgraph.operators import mentions
from labelgraph.operators.cleaning import split_pair_key
from labelgraph.operators.context import with_request_key
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.joins import union_tables
from labelgraph.operators.lookup import lookup_candidates
from labelgraph.operators.merging import filter_linked_edges
from labelgraph.operators.questions import DRUG_TAGS
from labelgraph.runtime import materialize, side_by_side
from labelgraph.schemas import NAME_KEY
from labelgraph.sources.folders import Inputs, Outputs

LAST_QUARTER = datetime(2025, 10, 1, tzinfo=UTC)


def learn_link_verifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on stored verdicts to predict whether a name and label are synonyms."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    labeled = verdicts.build_verdict_examples(
        inputs["replies"], "verify_drug", "verify_disease"
    )
    pairs = split_pair_key(labeled, "request", "name", "label")
    typed_pairs = pairs.withColumn("entity_type", substring_index("task", "_", -1))
    examples = materialize(
        verdicts.add_link_features(typed_pairs, inputs["lexicon"]), "examples"
    )
    classifier = verdicts.train_verdict_classifier(examples, outputs.path("model"))
    scored = verdicts.predict_verdicts(examples.filter("held_out"), classifier)
    predictions = outputs.save(
        "predictions",
        scored.select("task", "request", "verdict", "probability", "predicted"),
    )
    outputs.save("quality", verdicts.evaluate_verdicts(predictions))
    return predictions


def learn_drug_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train classifiers on stored verdicts to tag allergens and diagnostic agents by name."""
    outputs = Outputs(spark, output_dir)
    tasks = DRUG_TAGS.values()
    labeled = verdicts.build_verdict_examples(
        Inputs(spark, data_dir)["replies"], *tasks
    )
    examples = materialize(
        verdicts.add_name_features(labeled.withColumnRenamed("request", "name")),
        "examples",
    )

    def train_and_predict(task: str) -> DataFrame:
        task_examples = examples.filter(col("task") == task)
        classifier = verdicts.train_verdict_classifier(
            task_examples, outputs.path(f"{task}_model")
        )
        return verdicts.predict_verdicts(task_examples.filter("held_out"), classifier)

    scored = union_tables(
        side_by_side(spark, *(partial(train_and_predict, task) for task in tasks))
    )
    predictions = outputs.save(
        "predictions", scored.select("task", "name", "verdict", "predicted")
    )
    outputs.save("quality", verdicts.evaluate_verdicts(predictions))
    return predictions


def learn_candidate_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a ranker on the LLM's past choices to select a candidate identifier for each name."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    names = mentions.get_names_to_link(inputs["passages"], inputs["replies"])
    labeled = ranker.build_ranker_examples(
        lookup_candidates(names, inputs["lexicon"]), inputs["replies"]
    )
    examples = materialize(ranker.add_candidate_features(labeled), "examples")
    classifier = ranker.train_ranker(examples, outputs.path("model"))
    held_out = examples.filter("held_out")
    top_candidates = ranker.select_top_candidates(held_out, classifier)
    saved = outputs.save_all(
        predictions=top_candidates.selectExpr(
            *NAME_KEY, "chosen_id", "curie AS predicted_id"
        ),
        quality=ranker.evaluate_ranker(held_out, top_candidates),
    )
    return saved["predictions"]


def learn_mention_extractor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a tagger on stored extractions to find indicated or contraindicated diseases."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    passages = with_request_key(inputs["passages"])
    held_out = is_held_out("request_key")
    extractions = mentions.extract_disease_lists(passages, Responder(inputs["replies"]))
    disease_lists, sentences = side_by_side(
        spark,
        lambda: materialize(
            extractions.select("passage_id", *tagger.TEXT_KEY_COLUMNS, "disease_list"),
            "lists",
        ),
        lambda: materialize(
            tagger.split_sentences(passages, inputs["lexicon"]), "sentences"
        ),
    )
    classifier = tagger.train_tagger(
        sentences, disease_lists.filter(~held_out), outputs.path("model")
    )
    tagged = tagger.tag_mentions(
        disease_lists.filter(held_out), sentences.filter(held_out), classifier
    )
    predictions = outputs.save(
        "predictions", tagged.select("passage_id", "disease_name")
    )
    labeled = disease_lists.filter(held_out & col("disease_list").isNotNull())
    eval_predictions = predictions.join(labeled, "passage_id", "left_semi")
    outputs.save(
        "quality",
        tagger.evaluate_mentions(eval_predictions, mentions.parse_mentions(labeled)),
    )
    return predictions


def rank_repurposing_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    train_until: datetime = LAST_QUARTER,
) -> DataFrame:
    """Train on the pairs linked before `train_until` and recommend `k` new diseases per drug."""
    outputs = Outputs(spark, output_dir)
    edges = filter_linked_edges(Inputs(spark, data_dir)["linked_rows"])
    train_edges = edges.filter(col("linked_at") < train_until)
    test_edges = edges.filter(col("linked_at") >= train_until)
    model = repurposing.fit_repurposing(train_edges).save(outputs)
    baseline = repurposing.recommend_diseases(model.by_popularity(), train_edges, k)
    predictions, baseline_predictions = side_by_side(
        spark,
        lambda: outputs.save(
            "predictions", repurposing.recommend_diseases(model, train_edges, k)
        ),
        lambda: materialize(baseline, "baseline"),
    )
    outputs.save(
        "quality",
        repurposing.count_recommendation_hits(
            test_edges, learned=predictions, popularity=baseline_predictions
        ),
    )
    return predictions
