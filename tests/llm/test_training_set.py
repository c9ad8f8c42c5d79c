"""Tests for assembling packed pieces into training shards."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from labelgraph.llm import packing, queries, training_set
from labelgraph.sources.folders import Outputs
from labelgraph.sources.stored import current_folder
from tests.llm.support import documents, random_text, read, with_conflicting_columns
from tests.support import to_row_multiset, column, collect_as_dicts

pytestmark = pytest.mark.side_by_side


def token_stream(texts):
    tokenizer = Tokenizer.from_file(packing.resolve_tokenizer_path(queries.TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return np.array(
        [token_id for encoding in encodings for token_id in (*encoding.ids, 1)], "<u4"
    ).tobytes()


def pack_documents(docs_df):
    return training_set.pack_sequences(
        docs_df, packing.resolve_tokenizer_path(queries.TOKENIZER)
    )


def concat_unpadded_tokens(sequences):
    sorted_sequences = sorted(sequences, key=lambda row: row["sequence_id"])
    return b"".join(row["ids"][: 4 * sum(row["lengths"])] for row in sorted_sequences)


def test_written_shards_contain_every_token_once_and_match_manifest(
    spark, tiny_dir, out
):
    manifest = collect_as_dicts(queries.training_shards(spark, tiny_dir, out, shards=5))
    sequences_dir = current_folder(spark, Outputs(spark, out).path("sequences"))
    sequences = pq.read_table(Path(sequences_dir.removeprefix("file:"))).to_pylist()
    texts = read(tiny_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    assert concat_unpadded_tokens(sequences) == token_stream(texts)
    assert sorted(entry["shard"] for entry in manifest) == list(range(5))
    for entry in manifest:
        shard_rows = [row for row in sequences if row["shard"] == entry["shard"]]
        assert sorted(row["slot"] for row in shard_rows) == list(
            range(entry["n_sequences"])
        )
        assert abs(len(shard_rows) - len(sequences) / 5) < 1
        assert (
            entry["n_tokens"]
            == len(concat_unpadded_tokens(shard_rows)) // 4
            == 2048 * len(shard_rows) - entry["n_padding"]
        )


def test_in_place_sequence_assembly_matches_grouped_assembly(spark):
    rows = [
        (0, None),
        *((n, random_text(n, 7 * n)) for n in range(1, 60)),
        (60, random_text(0, 100_000)),
    ]
    docs_df = documents(spark, *rows)
    tokenizer_path = packing.resolve_tokenizer_path(queries.TOKENIZER)
    config = packing.PackingConfig(window=16, run_bytes=1000)
    in_place_df = training_set.pack_sequences(docs_df, tokenizer_path, config, pad_id=7)
    grouped_df = packing.assemble_sequences(
        packing.pack_documents(docs_df, tokenizer_path, config), 16, pad_id=7
    )
    assert collect_as_dicts(in_place_df.orderBy("sequence_id")) == collect_as_dicts(
        grouped_df.orderBy("sequence_id")
    )


def test_shuffled_order_of_edge_case_rows_depends_only_on_seed(spark):
    rows = [
        (None, "no id"),
        (0, None),
        (1, ""),
        *[(2, random_text(0, 90))] * 9,
        (3, random_text(1, 20_000)),
    ]
    sequences_df = pack_documents(with_conflicting_columns(documents(spark, *rows)))
    sequences_df = with_conflicting_columns(sequences_df).withColumn(
        "shard", lit("old")
    )
    sharded_df = training_set.shard_sequences(sequences_df, shards=3)
    assert concat_unpadded_tokens(collect_as_dicts(sharded_df)) == token_stream(
        text for _, text in rows
    )
    sequence_ids = column(sharded_df.orderBy("shard", "slot"), "sequence_id")
    assert sequence_ids != sorted(sequence_ids)
    resharded_dfs = (
        training_set.shard_sequences(sequences_df.repartition(5), 3, seed)
        for seed in (0, 1)
    )
    baseline, same_seed, other_seed = (
        to_row_multiset(training_set.manifest(df))
        for df in (sharded_df, *resharded_dfs)
    )
    assert baseline == same_seed != other_seed


@pytest.mark.parametrize("n_documents", [0, 1])
def test_manifest_omits_empty_shards(spark, n_documents):
    sequences_df = pack_documents(documents(spark, *[(1, "")] * n_documents))
    manifest_df = training_set.manifest(
        training_set.shard_sequences(sequences_df, shards=4)
    )
    assert column(manifest_df, "n_padding") == [2047] * n_documents
