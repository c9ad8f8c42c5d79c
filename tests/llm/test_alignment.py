"""Tests for aligning tokens across two tokenizers and counting token links."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from labelgraph.llm import alignment, arrays, queries, token_links, vocabularies
from labelgraph.llm.packing import resolve_tokenizer_path
from labelgraph.llm.vocabularies import load_vocabulary
from tests.llm.support import documents, random_text, read, with_conflicting_columns
from tests.support import assert_rows_equal, column, make_df

pytestmark = pytest.mark.side_by_side


def files():
    return resolve_tokenizer_path(queries.TOKENIZER), resolve_tokenizer_path(
        queries.SECOND_TOKENIZER
    )


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(files()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=files()[1])


def reference_groups(text):
    """Tokenize the full text and return the A and B token IDs between each pair of shared boundaries."""
    tokenizer_a, tokenizer_b = tokenizers()
    if not text or "▁" in text:
        return []
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    a_ids = encoding.ids
    b_sizes = (
        tokenizer_b.is_byte(n)
        or len(tokenizer_b.id_to_piece(n).replace("▁", " ").encode())
        for n in b_ids
    )
    a_ends = {
        end: n for n, end in enumerate(accumulate(map(len, encoding.tokens), initial=0))
    }
    b_ends = {end: n for n, end in enumerate(accumulate(b_sizes, initial=0))}
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in pairwise(sorted(a_ends.keys() & b_ends.keys()))
    ]


def assert_matches_brute_force(spark, data_dir):
    docs = [
        (d["doc_id"], reference_groups(d["text"]))
        for d in read(data_dir, "documents").to_pylist()
    ]
    counts = Counter((a[-1], b[-1]) for _, groups in docs for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    expected = []
    for doc_id, groups in docs:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        scores = sum(counts[a, b] == max_counts[b] for a, b in links), sum(
            map(counts.get, links)
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, *token_counts, len(groups), len(links), *scores, digest)
        )
    assert_rows_equal(queries.token_alignments(spark, data_dir), expected)
    expected_pairs = [
        (a, b, count, count == max_counts[b]) for (a, b), count in counts.items()
    ]
    assert_rows_equal(queries.vocabulary_map(spark, data_dir), expected_pairs)


@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "ab"]), st.integers(1, 70)), max_size=12
    )
)
@settings(deadline=None, max_examples=300)
def test_matched_boundaries_equal_set_intersection(runs):
    boundary_sides = [sides for sides, length in runs for _ in range(length)] + ["ab"]
    a_ends, b_ends = (
        np.flatnonzero([side in sides for sides in boundary_sides]) for side in "ab"
    )
    _, *expected = np.intersect1d(a_ends, b_ends, return_indices=True)
    assert np.array_equal(alignment.match_token_boundaries(a_ends, b_ends), expected)


def test_long_aligned_runs_need_few_probes(monkeypatch):
    probes, original_members = [], arrays.members
    monkeypatch.setattr(alignment, "TOKENS_PER_LANE", 10**9)
    monkeypatch.setattr(
        arrays, "members", lambda *args: probes.append(1) or original_members(*args)
    )
    a_ends = np.arange(100_000)
    a_indices, b_indices = alignment.match_token_boundaries(
        a_ends, np.delete(a_ends, 50_000)
    )
    assert (
        len(a_indices) == 99_999
        and set(a_indices - b_indices) == {0, 1}
        and len(probes) < 30
    )


@pytest.mark.parametrize(
    ("by_words", "remembered"), [(True, 1 << 20), (True, 0), (False, 0)]
)
def test_per_word_encoding_matches_full_text_encoding(
    monkeypatch, by_words, remembered
):
    rng = random.Random(remembered)
    model = tokenizers()[1]
    monkeypatch.setattr(vocabularies, "MAX_REMEMBERED_BYTES", remembered)
    if not by_words:
        monkeypatch.setattr(vocabularies, "_keeps_texts", lambda _: False)
    vocabulary = vocabularies.PieceVocabulary(model.serialized_model_proto())
    assert vocabulary.by_words == by_words
    pieces = [model.id_to_piece(n).replace("▁", " ") for n in range(len(model))]
    pieces += [*" \n\t\r\x00\xa0▁😀ﬁ", "   "] * 1000
    for _ in range(5):
        texts = ["".join(rng.choices(pieces, k=1 + n % 30)) for n in range(2000)]
        assert vocabulary.encode(pa.array(texts)).to_pylist() == model.encode(texts)


def test_whitespace_normalizing_model_uses_full_text_encoding():
    remove_extra_whitespace = b"\x1a\x02\x20\x01"
    model = tokenizers()[1]
    vocabulary = vocabularies.PieceVocabulary(
        model.serialized_model_proto() + remove_extra_whitespace
    )
    assert vocabulary.encode(pa.array(["a   b "])).to_pylist() == [model.encode("a b")]


def test_sample_matches_brute_force(spark, tiny_dir):
    assert_matches_brute_force(spark, tiny_dir)


def test_edge_case_texts_and_duplicate_rows_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r.,'sé字😀\x00\xa0 ",
        "  ",
        "the",
        "12",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(600)]
    texts += [None, " ", "lower ▁ block", "<unk> </s>", random_text(1, 120_000)]
    rows = [*enumerate(texts), (5, "twice"), (5, "twice"), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, *rows))
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    assert_matches_brute_force(spark, tmp_path)


def test_group_offsets_index_token_ids_and_text_bytes(spark):
    text = "Zebras ate 1234 crêpes 😀"
    docs = documents(spark, (1, None), (2, text)).withColumn("alignment", lit(0))
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 3L, string(x'61FF'), 0")
    null, valid, invalid = column(
        alignment.align_tokens(docs.union(invalid_utf8_df), *files()), "alignment"
    )
    assert null == invalid == {"a_ids": [], "b_ids": [], "groups": []}
    tokenizer_a, tokenizer_b = tokenizers()
    for group in valid["groups"]:
        prefix = text.encode()[: group["end"]].decode()
        assert tokenizer_a.decode(valid["a_ids"][: group["a"]]) == f" {prefix}"
        assert tokenizer_b.decode(valid["b_ids"][: group["b"]]) == prefix
    assert prefix == text and len(valid["groups"]) == len(reference_groups(text))


def test_score_links_counts_ties_as_best_and_overwrites_output_columns(spark):
    first, second, rare = (a_id << token_links.ID_BITS | 9 for a_id in (1, 2, 3))
    links_df = make_df(
        spark, "links array<long>", [first, first, rare], [second], [second], [], None
    )
    scored_df = token_links.score_links(
        with_conflicting_columns(links_df).withColumn("n_best", lit("x"))
    )
    assert_rows_equal(
        scored_df.select("n_links", "n_best", "count_sum"),
        [(3, 2, 5), *[(1, 1, 2), (0, 0, 0)] * 2],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(documents(spark).toArrow(), tmp_path / "documents.parquet")
    assert queries.token_alignments(spark, tmp_path).collect() == []


def test_rejects_tokenizer_that_drops_whitespace():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("words.json", b'{"pre_tokenizer": {"type": "Whitespace"}}')
