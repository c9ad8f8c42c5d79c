"""Tests for tokenization and sequence packing."""

import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labelgraph.llm import packing, queries
from labelgraph.llm.tokenizing import CachedEncoder
from tests.llm.support import documents, random_text, read, with_conflicting_columns
from tests.support import to_row_multiset, collect_as_dicts

pytestmark = pytest.mark.side_by_side

FRAGMENTS = [
    *" \n\t.,'1é語\xa0\u2003\x85\x1c\0😀",
    "  ",
    "'s",
    "the",
    "Word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def path():
    return packing.resolve_tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return CachedEncoder(
        Path(packing.resolve_tokenizer_path(request.param)).read_text("utf-8")
    )


def sort_and_check_pieces(pieces, window):
    """Sort pieces by sequence and offset, asserting they are non-empty, contiguous from 0 and fit in `window`."""
    pieces = sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"]))
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= window
    return pieces


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_word_cache_does_not_change_token_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_choose_cuts_minimizes_cost(candidates):
    positions = [0, *accumulate(gap for gap, _ in candidates)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in candidates)]))

    def compute_cost(cuts):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else 1e9
            for a, b in pairwise(cuts)
        )

    interior_cut_sets = (
        cuts
        for n in range(len(candidates))
        for cuts in combinations(positions[1:-1], n)
    )
    chosen_cuts = packing.choose_cuts(positions, list(penalties.values()), 10)
    assert (chosen_cuts[0], chosen_cuts[-1]) == (0, positions[-1])
    assert compute_cost(chosen_cuts) == min(
        compute_cost([0, *cuts, positions[-1]]) for cuts in interior_cut_sets
    )


def test_sample_is_packed_losslessly_in_order_with_little_padding(
    spark, sample_dir, ids_of
):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read(sample_dir, "documents").to_pylist()
    }
    pieces = sort_and_check_pieces(
        collect_as_dicts(queries.packed_documents(spark, sample_dir)), 2048
    )
    packed_lengths = {}
    for piece in pieces:
        token_ids, start = ids_by_doc[piece["doc_id"]], packed_lengths.get(
            piece["doc_id"], 0
        )
        packed_lengths[piece["doc_id"]] = end = start + piece["length"]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == zlib.crc32(np.array(token_ids[start:end], "<u4"))
    assert list(packed_lengths.items()) == sorted(
        (doc_id, len(token_ids)) for doc_id, token_ids in ids_by_doc.items()
    )
    assert sum(packed_lengths.values()) > 0.975 * 2048 * len(
        {piece["sequence_id"] for piece in pieces}
    )


def test_cuts_prefer_document_boundaries_then_sentence_boundaries(spark, path):
    sentence = " one two three four five six seven eight nine."
    docs = documents(spark, (1, sentence * 2), (2, sentence * 2), (3, sentence * 5))
    pieces = sort_and_check_pieces(
        collect_as_dicts(
            packing.pack_documents(docs, path, packing.PackingConfig(window=35))
        ),
        35,
    )
    assert [(piece["doc_id"], piece["length"]) for piece in pieces] == [
        (1, 21),
        (2, 10),
        (2, 11),
        (3, 20),
        (3, 31),
    ]
    high_penalty_config = packing.PackingConfig(window=35, sentence_penalty=40)
    pieces = sort_and_check_pieces(
        collect_as_dicts(packing.pack_documents(docs, path, high_penalty_config)), 35
    )
    assert [piece["length"] for piece in pieces] == [21, 21, 30, 21]


def test_edge_case_rows_round_trip_across_many_runs(spark, path, ids_of):
    rows = [(None, "no id"), (-(2**62), None), (0, ""), *[(1, random_text(0, 90))] * 9]
    rows += [
        *((n, random_text(n, n)) for n in range(2, 60)),
        (2**62, random_text(1, 100_000)),
    ]
    docs = with_conflicting_columns(documents(spark, *rows))
    small_run_config = packing.PackingConfig(run_bytes=1000)
    packed_df = packing.pack_documents(docs, path, small_run_config)
    expected = np.array([i for _, text in rows for i in ids_of(text)], "<u4").tobytes()
    assert (
        b"".join(
            piece["ids"]
            for piece in sort_and_check_pieces(collect_as_dicts(packed_df), 2048)
        )
        == expected
    )
    assert to_row_multiset(packed_df) == to_row_multiset(
        packing.pack_documents(docs.repartition(7), path, small_run_config)
    )

    sequences = collect_as_dicts(
        packing.assemble_sequences(packed_df, 2048, pad_id=7).orderBy("sequence_id")
    )
    assert (
        b"".join(row["ids"][: 4 * sum(row["lengths"])] for row in sequences) == expected
    )
    for row in sequences:
        n_tokens = sum(row["lengths"])
        assert np.frombuffer(row["ids"], "<u4")[n_tokens:].tolist() == [7] * (
            2048 - n_tokens
        )


def test_empty_input_returns_no_rows(spark, path):
    assert packing.pack_documents(documents(spark), path).collect() == []
