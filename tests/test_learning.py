"""Tests that trained models outperform their baselines on held-out data without data leakage."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from labelgraph.learning import repurposing, tagger, verdicts
from labelgraph.learning.classifier import TokenClassifier
from labelgraph.queries import extraction, learning
from labelgraph.queries.extraction_sql import DISEASE_LISTS, EXTRACT_MENTIONS
from labelgraph.queries.linking_sql import LOOKUP_CANDIDATES
from labelgraph.queries.shared_sql import EDGES, INDICATIONS
from labelgraph.schemas import TABLES
from labelgraph.sources.folders import Inputs, Outputs
from tests.support import (
    assert_rows_equal,
    to_row_multiset,
    column,
    computed_ahead,
    collect_as_dicts,
    make_df,
    make_ok_log_rows,
    read_rows,
    run_sql,
    sha256_hex,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

JOBS = [
    learning.learn_mention_extractor,
    learning.rank_repurposing_candidates,
    learning.learn_candidate_ranker,
    learning.learn_link_verifier,
    learning.learn_drug_tags,
]


def held_out(text):
    return sha256_hex(text)[0] in "0123"


def write_tables_with_altered_holdout(data_dir, output_dir):
    """Copy the input tables, altering only the data held out from training."""
    tables = {name: read_rows(data_dir, name) for name in TABLES}
    for reply in tables["replies"]:
        verdict = (reply["response"] or "").strip().upper()
        if verdict in ("TRUE", "FALSE") and held_out(reply["request"]):
            reply["response"] = "FALSE" if verdict == "TRUE" else "TRUE"
        elif reply["task"].endswith("indication") and reply["request"][0] in "0123":
            reply["response"] = "shake well"
    tables["linked_rows"] = [
        row for row in tables["linked_rows"] if row["linked_at"] < learning.LAST_QUARTER
    ]
    return write_tables(output_dir, **tables)


@pytest.fixture(scope="module")
def trained(spark, sample_dir, awkward_dir, empty_dir, tmp_path_factory):
    """Yield a function that returns a training job's result and outputs for a dataset."""
    altered_dir = write_tables_with_altered_holdout(
        sample_dir, tmp_path_factory.mktemp("altered")
    )
    data_dirs = {
        "sample": sample_dir,
        "altered": altered_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def train(job, dataset):
        outputs = Outputs(spark)
        return job(spark, data_dirs[dataset], outputs.folder), outputs

    with computed_ahead(
        [(job, dataset) for dataset in data_dirs for job in JOBS], train
    ) as futures:
        yield lambda job, dataset="sample": futures[job, dataset].result()


def mean_recall(rows):
    hits_by_class = [
        [row["predicted"] == verdict for row in rows if row["verdict"] == verdict]
        for verdict in (True, False)
    ]
    return sum(sum(hits) / len(hits) for hits in hits_by_class) / 2


def test_link_verifier_has_high_mean_recall(trained):
    result_df, outputs = trained(learning.learn_link_verifier)
    rows = collect_as_dicts(result_df)
    assert all(
        held_out(row["request"]) and row["predicted"] == (row["probability"] >= 0.5)
        for row in rows
    )
    assert mean_recall(rows) > 0.85
    for metrics in collect_as_dicts(outputs.read("quality")):
        task_rows = [row for row in rows if row["task"] == metrics["task"]]
        assert metrics["mean_recall"] == pytest.approx(mean_recall(task_rows))


def test_ranker_outperforms_first_candidate_baseline(trained, sample_dir):
    result_df, outputs = trained(learning.learn_candidate_ranker)
    ranks = {
        (entity_type, name, curie): rank
        for entity_type, name, rank, curie, *_ in to_row_multiset(
            run_sql(sample_dir, LOOKUP_CANDIDATES)
        )
    }
    rows = list(to_row_multiset(result_df))
    assert all(
        held_out(name) and (entity_type, name, predicted) in ranks
        for entity_type, name, _, predicted in rows
    )
    n_model_correct = sum(expected == predicted for *_, expected, predicted in rows)
    n_baseline_correct = sum(ranks[row[:3]] == 1 for row in rows)
    assert n_model_correct > n_baseline_correct
    assert_rows_equal(
        outputs.read("quality"),
        [
            ("learned", len(rows), n_model_correct),
            ("first_candidate", len(rows), n_baseline_correct),
        ],
    )


def test_tagger_outperforms_dictionary_baseline(spark, trained, sample_dir):
    result_df, outputs = trained(learning.learn_mention_extractor)
    labeled_passages = run_sql(
        sample_dir,
        f"SELECT passage_id, text FROM {DISEASE_LISTS} WHERE response IS NOT NULL",
    )
    holdout_ids = {
        passage_id
        for passage_id, text in to_row_multiset(labeled_passages)
        if held_out(text)
    }

    def get_holdout_pairs(rows):
        return {pair for pair in to_row_multiset(rows) if pair[0] in holdout_ids}

    ground_truth = get_holdout_pairs(
        run_sql(
            sample_dir, f"SELECT passage_id, disease_name FROM ({EXTRACT_MENTIONS})"
        )
    )

    def compute_f1(df):
        return (
            2
            * len(get_holdout_pairs(df) & ground_truth)
            / (len(get_holdout_pairs(df)) + len(ground_truth))
        )

    assert (
        compute_f1(result_df)
        > 0.9
        > compute_f1(
            extraction.lexicon_mentions(spark, sample_dir).select(
                "passage_id", "phrase"
            )
        )
    )
    assert outputs.read("quality").first().f1 == pytest.approx(compute_f1(result_df))


def test_saved_tagger_finds_out_of_vocabulary_diseases_and_skips_untreated_ones(
    spark, trained, sample_dir
):
    _, outputs = trained(learning.learn_mention_extractor)
    # The passage and its disease names are synthetic.
    text = (
        "Long-term control of severe bamobupathy. No benefit was seen in drelthalgia."
    )
    passages_df = make_df(spark, "relation string, text string", ("indication", text))
    lexicon_df = Inputs(spark, sample_dir)["lexicon"]
    mentions_df = tagger.extract_mentions(
        passages_df, lexicon_df, outputs.path("model")
    )
    assert column(mentions_df, "disease_name") == ["severe bamobupathy"]


def test_saved_drug_taggers_recall_rare_tags_and_generalize_to_unseen_names(
    spark, large_dir, out
):
    rows = collect_as_dicts(learning.learn_drug_tags(spark, large_dir, out))
    for task in ("allergen", "diagnostic"):
        assert mean_recall([row for row in rows if row["task"] == task]) > 0.85
    features_df = verdicts.add_name_features(
        make_df(spark, "name string", "birch pollen extract", "aspirin")
    )
    predictions_df = verdicts.predict_verdicts(
        features_df, TokenClassifier.load(spark, f"{out}/allergen_model")
    )
    assert column(predictions_df, "predicted") == [True, False]


def test_drug_taggers_trained_on_single_class_predict_that_class(spark, tmp_path):
    log_rows = make_ok_log_rows(*(("allergen", f"drug{n}", "FALSE") for n in range(40)))
    predictions_df = learning.learn_drug_tags(
        spark, write_tables(tmp_path, replies=log_rows)
    )
    assert set(column(predictions_df, "predicted")) == {False}


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_recommendations_match_brute_force_scoring(trained, request, data):
    result_df, outputs = trained(learning.rank_repurposing_candidates, data)
    training_sql = f"FROM {EDGES} WHERE linked_at < '2025-10-01'"
    edges = run_sql(request.getfixturevalue(f"{data}_dir"), training_sql).to_pylist()
    training_pairs = {(edge["drug_id"], edge["disease_id"]) for edge in edges}
    indication_pairs = {
        (edge["drug_id"], edge["disease_id"])
        for edge in edges
        if edge["relation"] == "indication"
    }
    family_by_drug = dict(
        iter(to_row_multiset(repurposing.RepurposingModel.load(outputs).families))
    )
    popularity = {
        disease: math.log1p(n)
        for disease, n in Counter(disease for _, disease in indication_pairs).items()
    }
    family_disease_counts = Counter(
        (family_by_drug[drug], disease) for drug, disease in indication_pairs
    )
    expected = []
    for drug in {drug for drug, _ in indication_pairs}:
        scores = {
            d: family_disease_counts[family_by_drug[drug], d]
            + popularity[d] / (1 + popularity[d])
            for d in popularity
            if (drug, d) not in training_pairs
        }
        top_diseases = sorted(scores, key=lambda disease: (-scores[disease], disease))[
            :10
        ]
        expected += [
            (drug, rank, disease, scores[disease])
            for rank, disease in enumerate(top_diseases, 1)
        ]
    assert_rows_equal(result_df, expected)


def test_recommendations_outperform_popularity_baseline_on_future_pairs(
    trained, sample_dir
):
    result_df, outputs = trained(learning.rank_repurposing_candidates)
    holdout_sql = (
        f"SELECT drug_id, disease_id FROM {INDICATIONS} WHERE linked_at >= '2025-10-01'"
    )
    n_hits = len(
        to_row_multiset(result_df.select("drug_id", "disease_id"))
        & to_row_multiset(run_sql(sample_dir, holdout_sql))
    )
    hits_by_method = {
        row["method"]: row["n_found"]
        for row in collect_as_dicts(outputs.read("quality"))
    }
    assert hits_by_method["learned"] == n_hits > 1.5 * hits_by_method["popularity"]


def test_disease_shared_by_all_drugs_does_not_merge_clusters(spark):
    drugs_df = spark.range(24).selectExpr("string(id) AS drug_id", "id DIV 8 AS kind")
    family_pairs_df = drugs_df.select(
        "drug_id", expr("explode(array(concat('a', kind), concat('b', kind)))"), lit(8)
    )
    pairs_df = drugs_df.selectExpr(
        "drug_id", "'pain' AS disease_id", "24 AS n_drugs"
    ).union(family_pairs_df)
    drugs_by_family = defaultdict(set)
    for drug, family in to_row_multiset(repurposing.cluster_drugs(pairs_df)):
        drugs_by_family[family].add(int(drug))
    assert sorted(map(sorted, drugs_by_family.values())) == [
        list(range(n, n + 8)) for n in (0, 8, 16)
    ]


@pytest.mark.parametrize(
    "job", [job for job in JOBS if job is not learning.learn_candidate_ranker]
)
def test_holdout_labels_do_not_affect_predictions(trained, job):
    assert_rows_equal(
        trained(job, "altered")[0].drop("verdict"), trained(job)[0].drop("verdict")
    )


@pytest.mark.parametrize("job", JOBS)
def test_jobs_handle_edge_case_and_empty_tables(trained, job):
    assert not trained(job, "awkward")[0].dropna().isEmpty()
    assert trained(job, "empty")[0].isEmpty()
