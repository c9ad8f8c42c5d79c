"""Run one corpus job over a folder of tables and save its rows under the job's name."""

from __future__ import annotations

import argparse
from inspect import signature

from pyspark.sql import SparkSession

from labelgraph.llm import queries
from labelgraph.runtime import SESSION_SETTINGS, temporary_scratch
from labelgraph.sources.folders import Outputs

JOBS = (
    queries.page_texts,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.duplicate_groups,
    queries.fingerprint_groups,
    queries.fingerprint_representatives,
    queries.collapsed_documents,
    queries.unlooped_documents,
    queries.benchmark_overlap,
    queries.language_model_scores,
    queries.nearest_embeddings,
    queries.rendered_chats,
    queries.token_alignments,
    queries.vocabulary_map,
    queries.packed_documents,
    queries.document_shards,
    queries.training_shards,
)


def main(argv: list[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser("labelgraph.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("labelgraph")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    outputs = Outputs(spark, args.output_dir)
    job = jobs[args.job]
    options = (
        {"output_dir": outputs.folder}
        if "output_dir" in signature(job).parameters
        else {}
    )
    with temporary_scratch(spark):
        outputs.save(args.job, job(spark, args.data_dir, **options)).show()


if __name__ == "__main__":
    main()
