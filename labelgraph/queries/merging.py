"""Jobs that validate, deduplicate, merge and export the saved linked rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from labelgraph.operators import merging, validation
from labelgraph.operators.cleaning import with_pair_key
from labelgraph.operators.joins import attach
from labelgraph.operators.ordering import totals_before
from labelgraph.plans.lists import list_name
from labelgraph.plans.pair_table import PairTable
from labelgraph.schemas import INDICATION, PAIR_KEY, REGULATORS, RELATIONS, TABLES
from labelgraph.sources.files import record_rows, rejected
from labelgraph.sources.folders import Inputs, Outputs
from labelgraph.sources.list_files import read_legacy_lists
from labelgraph.sources.listing import FileTree
from labelgraph.sources.stored import MissingTableError, exists

MID_YEAR = datetime(2025, 7, 1, tzinfo=UTC)


def _load_edges(
    spark: SparkSession, data_dir: str, relation: str | None = None
) -> DataFrame:
    return merging.filter_linked_edges(Inputs(spark, data_dir)["linked_rows"], relation)


def validate_linked_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the linked rows and return the invalid ones with all their failure reasons.

    Writes `accepted_rows`, `quarantined_rows` and `quarantine_counts`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    validated = validation.check_linked_rows(
        inputs["linked_rows"], inputs["equivalences"]
    )
    saved = outputs.save_all(
        accepted_rows=validated.filter("size(reasons) = 0").drop("reasons"),
        quarantined_rows=validated.filter("size(reasons) > 0"),
    )
    quarantined = saved["quarantined_rows"]
    outputs.save("quarantine_counts", validation.count_failure_reasons(quarantined))
    return quarantined.select("row_id", "source", "reasons")


def import_older_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lists: Mapping[tuple[str, str], str] | None = None,
) -> DataFrame:
    """Import lists with legacy headers into a single table of linked rows.

    `lists` maps each (source, relation) to a file or directory. It defaults to the subdirectories
    of `data_dir` with names like `fda_indications`. Writes `rejected_lists` and `linked_rows`,
    so the output directory can be used as the `data_dir` of the merging jobs.
    """
    if lists is None:
        default_paths = {
            (s, r): f"{data_dir}/{list_name(s, r)}"
            for s in REGULATORS
            for r in RELATIONS
        }
        lists = {
            key: path for key, path in default_paths.items() if exists(spark, path)
        }
    if not lists:
        raise MissingTableError(f"no lists in {data_dir}")
    parsed = read_legacy_lists(FileTree(spark, list(lists.values())).listing)
    source, relation = (lit(list(values))[col("root")] for values in zip(*lists))
    parsed = parsed.select(
        source.alias("source"), relation.alias("relation"), "*"
    ).drop("root")
    row_counts = parsed.groupBy("source", "relation", "file_id").agg(
        count("row_no").alias("n_rows")
    )
    offsets = totals_before(
        row_counts, ["source", "relation", "file_id"], first_id=col("n_rows")
    )
    with_offsets = attach(
        record_rows(parsed), offsets.select("file_id", "first_id"), ["file_id"]
    )
    rows = with_offsets.selectExpr(
        "*", "first_id + row_no - 1 AS row_id", "received_at AS linked_at"
    )
    saved = Outputs(spark, output_dir).save_all(
        linked_rows=rows.select(TABLES["linked_rows"].names),
        rejected_lists=rejected(parsed),
    )
    return with_pair_key(saved["linked_rows"].drop("row_id", "linked_at"))


def dedupe_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first whole row of every pair within each regulator's list."""
    return merging.dedupe_edges(_load_edges(spark, data_dir).drop("linked_at"))


def merge_regulator_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the regulators' indications into one row per pair. Writes `indications`."""
    edges = merging.filter_linked_edges(
        Inputs(spark, data_dir)["linked_rows"], INDICATION
    )
    merged = merging.merge_lists(
        edges.select(*PAIR_KEY, "source", "row_id", *merging.EVIDENCE_COLUMNS)
    )
    indications = merged.select(
        *PAIR_KEY, "pair_key", "row_id", *merging.EVIDENCE_COLUMNS, "fda", "ema", "pmda"
    )
    return Outputs(spark, output_dir).save("indications", indications)


def merge_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the regulators' indications, keeping every regulator's flag, labels and text."""
    return merging.merge_provenance(_load_edges(spark, data_dir, INDICATION))


def collect_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the ingredient spellings and disease mentions that support each indication pair."""
    return merging.collect_evidence(_load_edges(spark, data_dir, INDICATION))


def outer_merge_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the regulators' indications on all their names, ids and labels, with multiplicities."""
    rows = Inputs(spark, data_dir)["linked_rows"].filter(col("relation") == INDICATION)
    join_keys = [
        f"{entity}_{field}"
        for entity in ("drug", "disease")
        for field in ("name", "id", "label")
    ]
    return merging.merge_multiplicities(
        rows.select("source", *join_keys), "source", REGULATORS
    )


def training_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export `training_pairs`, the labelled training data for drug repurposing models."""
    pairs = merging.build_labelled_pairs(_load_edges(spark, data_dir))
    return Outputs(spark, output_dir).save("training_pairs", pairs)


def upsert_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_end: datetime = MID_YEAR,
) -> DataFrame:
    """Run the initial load of the `pairs` table, then upsert later linked rows month by month.

    Rerunning with the same `output_dir` merges any unprocessed rows, regardless of their month.
    """
    table = PairTable(spark, Outputs(spark, output_dir).path("pairs"))
    table.merge_monthly(_load_edges(spark, data_dir), first_load_end)
    return table.read()


def release_diff(
    spark: SparkSession, data_dir: str, new_from: datetime = MID_YEAR
) -> DataFrame:
    """Diff the pairs linked at or after `new_from` against those linked before it."""
    edges = _load_edges(spark, data_dir)
    is_new = col("linked_at") >= new_from
    return merging.diff_releases(edges.filter(~is_new), edges.filter(is_new))


def regulator_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indications that a regulator is missing for drugs it already lists."""
    return merging.find_regulator_gaps(_load_edges(spark, data_dir, INDICATION))
