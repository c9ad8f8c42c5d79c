"""From raw documents to packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. The
three filter stages only remove rows and preserve all input columns, including any extra ones.
No stage truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from labelgraph.llm import decontamination, near_duplicates, queries, toxicity
from labelgraph.operators.joins import union_tables
from labelgraph.runtime import SESSION_SETTINGS, temporary_scratch
from labelgraph.sources.folders import Outputs


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop documents scoring 0.5 or higher.

    Null and empty texts are kept. Long texts are averaged over all their words, and duplicate
    texts are either all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, queries.build_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near duplicates.

    Null and empty texts are not clustered. Rows with the same ID and text are deduplicated, and
    long texts are compared on all their shingles.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the `benchmark` table.

    Null and empty texts are kept. Long texts are scanned in full, and duplicate texts are either
    all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token IDs.

    A null or empty text yields only the end token, a long text spans as many sequences as needed,
    and duplicate rows are packed separately. Split points of equal cost resolve to the later one.
    """
    return queries.build_packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]
STAGE_NAMES = [name for name, _ in STAGES]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    start: str = STAGE_NAMES[0],
) -> DataFrame:
    """Run the stages on the `documents` table, saving each output under its stage name.

    `output_dir` defaults to a new location in the shared folder. To resume an interrupted run, set
    `start` to the unfinished stage, which then reads the previous stage's saved output.
    Intermediate tables, such as signatures and candidates, are deleted once their stage is saved.
    """
    outputs = Outputs(spark, output_dir)
    start_index = STAGE_NAMES.index(start)
    if start_index == 0:
        docs = queries.read(spark, sf_dir, "documents")
    else:
        docs = outputs.read(STAGE_NAMES[start_index - 1])
    for name, stage in STAGES[start_index:]:
        with temporary_scratch(spark):
            docs = outputs.save(name, stage(spark, docs, sf_dir))
    return docs


def compute_corpus_sizes(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Return document and text byte counts for a completed run's input and each filter's output."""
    tables = {"documents": queries.read(spark, sf_dir, "documents")}
    tables |= {name: Outputs(spark, output_dir).read(name) for name in STAGE_NAMES[:-1]}
    n_bytes = coalesce(F.sum(octet_length("text")), lit(0))
    size_aggs = count("*").alias("n_documents"), n_bytes.alias("n_bytes")
    return union_tables(
        docs.agg(lit(step).alias("step"), lit(name).alias("table"), *size_aggs)
        for step, (name, docs) in enumerate(tables.items())
    ).orderBy("step")


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and show the corpus size after each filter."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of documents, labels and benchmark")
    parser.add_argument("output_dir")
    parser.add_argument(
        "--start", choices=STAGE_NAMES, default=STAGE_NAMES[0], help="first stage"
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("labelgraph")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    run(spark, args.data_dir, args.output_dir, args.start)
    compute_corpus_sizes(spark, args.data_dir, args.output_dir).show()


if __name__ == "__main__":
    main()
