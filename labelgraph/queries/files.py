"""Jobs that ingest label archives and approval files, and export and read list files.

When given `files_dir`, a job reads the raw files under that directory instead of the input table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substr, when

from labelgraph.operators import approvals, sections
from labelgraph.operators.counts import count_outcomes
from labelgraph.runtime import side_by_side
from labelgraph.sources import approvals as approval_files
from labelgraph.sources import labels
from labelgraph.sources.delimited import COMMA, TAB, read_export
from labelgraph.sources.files import rejected
from labelgraph.sources.folders import Inputs, Outputs
from labelgraph.sources.list_files import read_list_file
from labelgraph.sources.single_file import write_single_file
from labelgraph.sources.stored import qualify_path


def read_label_archives(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Unpack each label archive, select its XML document and report any rejection reason."""
    archives = labels.read_label_archives(
        Inputs(spark, data_dir).label_archives(files_dir)
    )
    return archives.select("archive_id", "status", "member", "n_bytes")


def label_folder_inventory(spark: SparkSession, files_dir: str) -> DataFrame:
    """Return the file count and total bytes of downloaded labels by folder and status."""
    archives = labels.list_label_archives(spark, files_dir)
    relative_dir = substr("folder", lit(len(qualify_path(spark, files_dir)) + 2))
    with_sizes = archives.withColumns(
        {"folder": relative_dir, "file_bytes": col("length")}
    )
    groups = labels.read_label_archives(with_sizes).groupBy("folder", "status")
    return groups.agg(count("*").alias("n_files"), F.sum("file_bytes").alias("n_bytes"))


def _count_section_outcomes(parsed: DataFrame) -> DataFrame:
    outcomes = sections.get_section_outcomes(parsed)
    return count_outcomes(
        outcomes, ["section"], ["found", "missing", "failed"], total="n_archives"
    )


def mine_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse label archives into one table of ingredients and section text.

    Writes `labels`, `rejected_labels` and `section_yield`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    parsed = outputs.save(
        "labels", sections.mine_labels(inputs.label_archives(files_dir))
    )
    outputs.save_all(
        rejected_labels=rejected(parsed), section_yield=_count_section_outcomes(parsed)
    )
    return parsed.select(
        "archive_id", "status", "ingredients", "drug_name", *sections.SECTION_CODES
    )


def label_section_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each extracted section, count the archives that contain it, lack it or are unreadable."""
    return _count_section_outcomes(
        sections.mine_labels(Inputs(spark, data_dir)["label_archives"])
    )


def label_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each label's indication, contraindication and usage sections, with metadata."""
    return sections.extract_sections(Inputs(spark, data_dir)["label_archives"])


def joined_section_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concatenated text of every coded section in each label."""
    return sections.extract_section_text(Inputs(spark, data_dir)["label_archives"])


def label_code_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every code in the labels to identify other sections worth extracting."""
    return sections.count_codes(Inputs(spark, data_dir)["label_archives"])


def _extract_records_with_quarantine(parsed: DataFrame, outputs: Outputs) -> DataFrame:
    outputs.save("rejected_approvals", rejected(parsed))
    return approval_files.records(parsed)


def read_ema_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Read the records of all EU workbooks. Writes `rejected_approvals`."""
    files = Inputs(spark, data_dir).approval_files("EMA", files_dir)
    parsed = approval_files.read_ema_files(files)
    return _extract_records_with_quarantine(parsed, Outputs(spark, output_dir)).drop(
        "source"
    )


def read_pmda_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Read the records of all Japanese CSV files. Writes `rejected_approvals`."""
    files = Inputs(spark, data_dir).approval_files("PMDA", files_dir)
    parsed = approval_files.read_pmda_files(files)
    return _extract_records_with_quarantine(parsed, Outputs(spark, output_dir)).drop(
        "source"
    )


def standardize_approvals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine authorised EU approvals for human use and complete Japanese records into one table.

    Writes `approvals`, `approval_counts` and `rejected_approvals`.
    """
    files = Inputs(spark, data_dir)["approval_files"]
    parsed = approval_files.read_approval_files(files)
    records = approval_files.records(parsed)
    outcomes = records.withColumn(
        "outcome", when(approvals.is_eligible_approval(), "kept").otherwise("dropped")
    )
    saved_tables = Outputs(spark, output_dir).save_all(
        approvals=approvals.standardize_approvals(records),
        approval_counts=count_outcomes(
            outcomes, ["source"], ["kept", "dropped"], total="n_records"
        ),
        rejected_approvals=rejected(parsed),
    )
    return saved_tables["approvals"]


def ema_not_refused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the broader set of EU approvals: all products for human use that were not refused."""
    parsed = approval_files.read_ema_files(Inputs(spark, data_dir)["approval_files"])
    not_refused = approvals.standardize_ema(
        approval_files.records(parsed), approvals.NOT_REFUSED
    )
    return not_refused.drop("source", "category")


def export_delimited(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the linked rows as `linked_rows_tsv` and `linked_rows_csv`, and read back the TSV."""
    df = Inputs(spark, data_dir)["linked_rows"]
    outputs = Outputs(spark, output_dir)
    side_by_side(
        spark,
        *(partial(outputs.export, "linked_rows", df, sep) for sep in (TAB, COMMA)),
    )
    return read_export(spark, outputs.path("linked_rows_tsv"), df.schema, TAB)


def single_file_list(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the linked rows to a single TSV file, ordered by `row_id`, and read it back."""
    path = path or Outputs(spark).path("linked_rows.tsv")
    df = Inputs(spark, data_dir)["linked_rows"]
    write_single_file(df, path, ["row_id"], df.drop("row_id", "linked_at").columns)
    return read_list(spark, path)


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a workbook or delimited file of any size, including each record's row number."""
    return read_list_file(spark, path)
