"""Tests for the toxicity classifier."""

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from labelgraph.llm import arrays, queries, toxicity
from tests.llm.support import documents, random_text, read, with_conflicting_columns
from tests.support import to_row_multiset, column, collect_as_dicts, make_df

pytestmark = pytest.mark.side_by_side

# The insults in these texts are made up for the test.
INSULTS = ["grunthog", "snarfwit", "zwypcrux"]
TEXTS = [
    f"{random_text(n, 25)} {INSULTS[n % 3] if n % 4 == 0 else ''}" for n in range(400)
]


def labels(spark, *rows):
    return make_df(spark, "doc_id long, toxic int", *rows)


@pytest.fixture(scope="module")
def corpus(spark):
    label_rows = [(n, int(n % 4 == 0)) for n in range(len(TEXTS))]
    return documents(spark, *enumerate(TEXTS)), labels(spark, *label_rows)


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.fit_toxicity(*corpus)


def test_held_out_recall_meets_thresholds(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read(large_dir, "labels").to_pylist()
    }
    rows = collect_as_dicts(queries.toxicity_scores(spark, large_dir))
    assert len(rows) == len(read(large_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        held_out = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    flipped_labels = read(tiny_dir, "labels").to_pylist()
    for row in flipped_labels:
        row["toxic"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(read(tiny_dir, "documents"), tmp_path / "documents.parquet")
    before, after = (
        to_row_multiset(queries.toxicity_scores(spark, data_dir))
        for data_dir in (tiny_dir, tmp_path)
    )
    assert before == after


def reference_buckets(word):
    hashes = [xxhash.xxh3_64_intdigest(word)]
    padded_word = f"<{word}>"
    for ngram in (
        padded_word[start : start + n]
        for n in (3, 4, 5)
        for start in range(len(padded_word) - n + 1)
    ):
        hashes.append(0)
        for char in ngram:
            hashes[-1] = (hashes[-1] ^ ord(char)) * int(arrays.GOLDEN) % 2**64
    return [value * toxicity.BUCKETS >> 64 for value in hashes]


def softmax(model, mean_vectors):
    exp_logits = np.exp(toxicity.GAIN * mean_vectors @ model.weights + model.biases)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def test_scores_match_reference_forward_pass(model):
    vectors_by_bucket = dict(zip(model.buckets, model.embeddings))
    expected = []
    texts = [*TEXTS[:12], f"{random_text(1, 300)} (Grunthögs) -- snarf, SNARF!"]
    for text in texts:
        words = [
            *filter(
                None, (word.strip(string.punctuation) for word in text.lower().split())
            )
        ]
        vectors = [
            vectors_by_bucket[b]
            for word in words
            for b in reference_buckets(word)
            if b in vectors_by_bucket
        ]
        expected.append(
            softmax(model, sum(vectors, 0 * model.embeddings[0]) / len(words))[1]
        )
    assert model.predict(pa.array(texts)) == pytest.approx(expected, rel=1e-4)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    targets = np.array([0, 1, 1, 0])
    term_freqs, word_buckets, sample_weights = (
        rng.random(shape) / 3 for shape in [(4, 5), (5, 6), 4]
    )
    parameters = [rng.normal(0, 0.2, shape) for shape in [(6, 3), (3, 2), 2]]
    model = toxicity.ToxicityModel(np.arange(6), *parameters)

    def compute_loss():
        probabilities = softmax(model, term_freqs @ word_buckets @ model.embeddings)
        return -sample_weights @ np.log(probabilities[range(4), targets])

    sparse_inputs = (
        toxicity.SparseMatrix(*m.nonzero(), m.ravel(), m.shape)
        for m in (term_freqs, word_buckets)
    )
    gradients = toxicity.loss_gradients(model, *sparse_inputs, targets, sample_weights)
    for parameter, gradient in zip(parameters, gradients):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_detects_unseen_misspellings(model):
    misspellings = ["grunthogg", "Snarfwitt!", "zzwypcrux", "gruntthog"]
    scores = model.predict(
        pa.array([f"{random_text(word, 12)} {word}" for word in misspellings])
    )
    assert (scores > 0.5).all()
    assert (
        model.predict(pa.array([random_text(-n, 12) for n in range(500, 550)])) < 0.5
    ).all()


def test_long_texts_are_scored_without_truncation(model):
    clean_text = random_text(1, 600_000)
    assert list(
        model.predict(pa.array([clean_text, clean_text + " snarfwit" * 30_000])) > 0.5
    ) == [0, 1]


def test_training_is_invariant_to_partitioning_duplicates_and_null_labels(
    spark, corpus, model
):
    docs_df, labels_df = corpus
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df).union(documents(spark, (None, "a"), (900, None)))
    )
    labels_df = labels_df.union(labels_df).union(
        labels(spark, (None, 1), (1, None), (900, 1))
    )
    retrained_model = toxicity.fit_toxicity(docs_df.repartition(5), labels_df)
    assert all(np.array_equal(a, b) for a, b in zip(model, retrained_model))


def test_training_sample_respects_row_and_byte_limits(corpus):
    assert (
        toxicity.sample_training_data(
            *corpus, toxicity.TrainingConfig(sample_rows=7)
        ).count()
        == 14
    )
    texts = column(
        toxicity.sample_training_data(
            *corpus, toxicity.TrainingConfig(sample_bytes=1000)
        ),
        "text",
    )
    assert 1500 < len("".join(texts)) <= 2000 and set(texts) <= set(TEXTS)


def test_edge_case_rows_are_scored_and_filtering_preserves_schema(spark, model):
    rows = [(1, None), (2, ""), (3, " ?! "), (None, "snarfwit"), (5, "ael"), (5, "ael")]
    docs_df = with_conflicting_columns(documents(spark, *rows)).withColumnRenamed(
        "id", "score"
    )
    scores = column(toxicity.score_toxicity(docs_df, model), "score")
    assert scores[:3] == [0, 0, 0] and scores[3] > 0.5 > scores[4] == scores[5]
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.schema == docs_df.schema and column(filtered_df, "doc_id") == [
        1,
        2,
        3,
        5,
        5,
    ]


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(2, 0), (3, 1)]])
def test_drops_no_documents_without_usable_training_data(spark, marks):
    docs_df = documents(spark, (1, "snarfwit"), (2, "?"), (3, "!"))
    model = toxicity.fit_toxicity(docs_df, labels(spark, *marks))
    assert toxicity.drop_toxic(docs_df, model).count() == 3
    assert toxicity.score_toxicity(documents(spark), model).collect() == []
