"""Tests for the Bloom filter language model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from labelgraph.llm import bloom, language_model, queries
from labelgraph.runtime import materialize
from tests.llm.support import (
    documents,
    random_text,
    read,
    split_lowercase_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, column, collect_as_dicts

END_TOKEN = ""


def ngrams_by_token(text, order):
    """Return the n-grams ending at each token of the text, shortest first."""
    tokens = (END_TOKEN, *split_lowercase_words(text), END_TOKEN)
    return [
        [tokens[end - n : end] for n in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def reference_scores(train_texts, texts, order):
    """Yield `n_tokens, n_known, base_score, score` for each text, using in-memory n-gram counts."""
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in ngrams_by_token(text, order)
        for ngram in ngrams
    )
    quantized_counts = dict(
        zip(counts, bloom.LEVEL_MIDPOINTS[bloom.quantize(list(counts.values()))])
    )
    total = sum(count + 0.5 for ngram, count in counts.items() if len(ngram) == 1) + 0.5
    for text in texts:
        is_known, base_score, score = [], 0, 0
        for unigram, *higher_order_ngrams in ngrams_by_token(text, order):
            probability = (quantized_counts.get(unigram, 0) + 0.5) / total
            for ngram in higher_order_ngrams:
                context_count = quantized_counts.get(ngram[:-1], 0)
                conditional_prob = quantized_counts.get(ngram, 0) / max(
                    context_count, 1
                )
                probability += (
                    0.5
                    * context_count
                    / (context_count + 10)
                    * (conditional_prob - probability)
                )
            is_known.append(unigram in counts)
            base_score += math.log10((counts[unigram] + 0.5) / total)
            score += math.log10(probability)
        yield len(is_known), sum(is_known), base_score, score


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 200_000, np.uint64)
    counts = np.minimum(rng.zipf(1.8, len(keys)), 10**12) * (np.arange(len(keys)) % 2)
    filter_words = bloom.build(keys, counts, bits_per_entry=12)
    errors = bloom.read_levels(
        filter_words, np.array([0, len(filter_words)]), keys
    ) - bloom.quantize(counts)
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.015
        and (errors > 1).mean() < 0.0005
    )
    assert bloom.LEVEL_MIDPOINTS[bloom.quantize(counts)] == pytest.approx(
        counts, rel=0.26
    )


def test_sample_base_scores_are_exact_and_model_scores_are_within_tolerance(
    spark, sample_dir
):
    docs = read(sample_dir, "documents").sort_by("doc_id").to_pylist()
    held_out = [zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 1 for doc in docs]
    train_texts = [
        doc["text"] for doc, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    rows = collect_as_dicts(
        queries.language_model_scores(spark, sample_dir).orderBy("doc_id")
    )
    assert [row["held_out"] for row in rows] == held_out
    assert {row["train_tokens"] for row in rows} == {
        sum(len(ngrams_by_token(t, 1)) for t in train_texts)
    }
    expected = reference_scores(train_texts, [doc["text"] for doc in docs], 2)
    relative_errors = []
    for row, (*exact_values, score) in zip(rows, expected):
        assert [row["n_tokens"], row["n_known"], row["base_score"]] == pytest.approx(
            exact_values, 1e-12
        )
        relative_errors.append(abs(row["score"] / score - 1))
    assert np.mean(relative_errors) < 0.005


def test_broadcast_and_shuffle_scores_match_on_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_PIECE_BYTES", 5 << 20)
    texts = [random_text(n, 30, vocabulary=40) for n in range(100)]
    texts += [
        None,
        "",
        " \n",
        "É é A\ta\xa0a",
        "twice",
        "twice",
        random_text(0, 450_000, 99),
    ]
    rows = [
        (None, "Unseen words a e"),
        *((n // 2, text) for n, text in enumerate(texts)),
    ]
    docs = with_conflicting_columns(documents(spark, *rows))
    model = language_model.train_language_model(
        docs.filter("doc_id >= 25"),
        order=3,
        bits_per_entry=600,
        text_bytes_per_shard=500_000,
    )
    broadcast_rows = collect_as_dicts(language_model.score_texts(docs, model))
    expected = reference_scores(texts[50:], [text for _, text in rows], 3)
    assert model.n_shards > 5 and [row["doc_id"] for row in broadcast_rows] == [
        n for n, _ in rows
    ]
    for row, expected_scores in zip(broadcast_rows, expected):
        assert list(row.values())[1:] == pytest.approx(expected_scores, rel=0.002)
    assert_rows_equal(
        language_model.score_texts(docs, model, max_broadcast_bytes=0), broadcast_rows
    )


@pytest.fixture
def small_file_splits(spark):
    settings = {
        "parquet.block.size": 10_000,
        "spark.sql.files.maxPartitionBytes": 20_000,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_broadcast_and_shuffle_scores_match_when_block_spans_partitions(
    spark, small_file_splits
):
    docs = documents(spark, *((n, random_text(n, 40)) for n in range(1000))).coalesce(1)
    partition_ids_df = (
        materialize(docs, "texts").select(spark_partition_id()).distinct()
    )
    model = language_model.train_language_model(docs, text_bytes_per_shard=100_000)
    broadcast_rows = collect_as_dicts(language_model.score_texts(docs, model))
    assert partition_ids_df.count() > 3 and model.n_shards > 3
    assert_rows_equal(
        language_model.score_texts(docs, model, max_broadcast_bytes=0), broadcast_rows
    )


def test_empty_shards_return_zero_counts(spark):
    model = language_model.train_language_model(
        documents(spark, (1, "a" * 30)), 2, 600, 1
    )
    docs = documents(spark, (1, random_text(1, 50)))
    expected = [
        (1, *scores) for scores in reference_scores(["a" * 30], [random_text(1, 50)], 2)
    ]
    for limit in (0, 10**6):
        assert_rows_equal(
            language_model.score_texts(docs, model, max_broadcast_bytes=limit), expected
        )


def test_held_out_text_scores_above_unigram_baseline_and_permuted_text_below(spark):
    rng = random.Random(0)
    texts = [
        " ".join(random_text(rng.randrange(50), 6) for _ in range(10))
        for _ in range(201)
    ]
    model = language_model.train_language_model(documents(spark, *enumerate(texts[1:])))
    permuted_text = " ".join(rng.sample(texts[0].split(), 60))
    docs = documents(spark, (1, texts[0]), (2, permuted_text))
    original, permuted = collect_as_dicts(language_model.score_texts(docs, model))
    assert (
        original["score"] > original["base_score"] / 2
        and permuted["score"] < permuted["base_score"]
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = language_model.train_language_model(documents(spark))
    assert language_model.score_texts(documents(spark), model).collect() == []
    assert column(
        language_model.score_texts(documents(spark, (1, "a b")), model), "score"
    ) == [0]
