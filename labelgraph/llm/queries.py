"""Run each corpus operator on a directory of tables with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from labelgraph.llm import (
    alignment,
    chat,
    decontamination,
    language_model,
    main_text,
    near_duplicates,
    packing,
    periodic_runs,
    search,
    sharding,
    simhash,
    token_links,
    toxicity,
    training_set,
    url_filter,
)
from labelgraph.llm.frames import is_in_fold
from labelgraph.llm.url_filter import ALLOW, BLOCK, Rule
from labelgraph.sources.folders import Outputs

TOXICITY_FOLD = 0
LANGUAGE_MODEL_FOLD = 1
TOKENIZER = "byte_bpe_50k.json"
SECOND_TOKENIZER = "piece_bpe_32k.model"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity classifier on `docs` and the `labels` table, excluding the held-out fold."""
    return toxicity.fit_toxicity(
        docs, read(spark, sf_dir, "labels").filter(~is_in_fold(TOXICITY_FOLD))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out of training."""
    docs = read(spark, sf_dir, "documents")
    return toxicity.score_toxicity(
        docs, build_toxicity_model(spark, docs, sf_dir)
    ).select(
        "doc_id",
        is_in_fold(TOXICITY_FOLD).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's position in size-balanced shards, with a checksum of its text."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return sharding.shard_documents(docs, shards).select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read(spark, sf_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_token_rates(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(
    spark: SparkSession, sf_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top `k` neighbors of each embedding whose id is divisible by `every`."""
    vectors = search.quantize(
        read(spark, sf_dir, "embeddings"), "vec_id", "embedding", scale=256
    )
    neighbors = search.top_k(
        vectors.filter(col("id") % every == 0), vectors, k, skip_own_id=True
    )
    return neighbors.withColumnRenamed("id", "vec_id")


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.near_duplicate_groups(read(spark, sf_dir, "documents"))


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 2,048-token sequences and return the pieces with `ids` and a checksum."""
    pieces = packing.pack_documents(
        docs, packing.resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_packed_pieces(read(spark, sf_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def training_shards(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    shards: int = 24,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as padded, shuffled `sequences` in shards, and return their manifest."""
    tokenizer_path = packing.resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    sequences = training_set.pack_sequences(
        read(spark, sf_dir, "documents"), tokenizer_path
    )
    sharded = training_set.shard_sequences(sequences, shards)
    path = Outputs(spark, output_dir).path("sequences")
    return training_set.manifest(
        sharding.write_shards(sharded, path, training_set.CODEC)
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its template's low-quality rate."""
    low_quality = url_filter.is_low_quality(col("html"))
    classified = url_filter.classify_urls(
        read(spark, sf_dir, "pages"), low_quality, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def language_model_scores(
    spark: SparkSession, sf_dir: str, order: int = 2
) -> DataFrame:
    """Compute each document's log probability under a model trained with one fold held out."""
    docs = read(spark, sf_dir, "documents")
    held_out = is_in_fold(LANGUAGE_MODEL_FOLD)
    model = language_model.train_language_model(docs.filter(~held_out), order)
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, with a digest of the matched item ids."""
    docs = read(spark, sf_dir, "documents")
    benchmark = read(spark, sf_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def rendered_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render conversations as training text, dropping snapshots of longer conversations."""
    return chat.format_chats(read(spark, sf_dir, "conversations"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count and longest run, with digests for comparison."""

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", run.start, run.length, run.period)

    with_runs = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    return with_runs.withColumn(
        "longest", periodic_runs.longest_run(col("runs"))
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def collapsed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add each document's periodic `runs` and collapse each run in its text to one period."""
    with_runs = periodic_runs.find_periodic_runs(read(spark, sf_dir, "documents"))
    text = when(size("runs") > 0, col("collapsed")).otherwise(col("text"))
    return with_runs.withColumn("text", text).drop("collapsed")


def unlooped_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collapse repetition loops in each document to one period, preserving lines and paragraphs."""
    return periodic_runs.remove_repeats(read(spark, sf_dir, "documents"))


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and group, linking within Hamming distance 3."""
    groups = simhash.simhash_groups(read(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.as_hex(col("fingerprint")))


def fingerprint_representatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full row of the lowest-id document in each group of `fingerprint_groups`."""
    return simhash.drop_fingerprint_duplicates(read(spark, sf_dir, "documents"))


def _summarize_document_alignments(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None
) -> DataFrame:
    paths = (
        packing.resolve_tokenizer_path(name, tokenizer_dir)
        for name in (TOKENIZER, SECOND_TOKENIZER)
    )
    aligned = alignment.align_tokens(read(spark, sf_dir, "documents"), *paths)
    summary = token_links.summary(col("alignment")).alias("summary")
    return aligned.select("doc_id", summary).select("doc_id", "summary.*")


def token_alignments(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarize the two tokenizers' alignment per document and score its links by frequency."""
    scored = token_links.score_links(
        _summarize_document_alignments(spark, sf_dir, tokenizer_dir)
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def vocabulary_map(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count how often each pair of token ids from the two tokenizers is linked in the corpus."""
    return token_links.count_links(
        _summarize_document_alignments(spark, sf_dir, tokenizer_dir)
    ).drop("link")
