"""Jobs that use a language model only through offline batches.

Each run imports the given result files and writes the next batch to `requests` as keyed JSON
lines. Imports are idempotent. Lines that are malformed or have an unknown key are quarantined in
`rejected_results`.
"""

from __future__ import annotations

import json
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labelgraph.functions import column_named
from labelgraph.operators import questions
from labelgraph.operators.call_log import CALL_KEYS
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.joins import among, attach, union_tables
from labelgraph.operators.questions import Prompts
from labelgraph.plans.answers import create_model_responder
from labelgraph.plans.lists import BuildSettings, create_list_build
from labelgraph.plans.offline import PendingAnswersError, OfflineBatches, OfflineModel
from labelgraph.schemas import TABLES
from labelgraph.sources import batch_files
from labelgraph.sources.folders import Inputs, Outputs


def offline_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    results_dir: str | None = None,
    settings: BuildSettings = BuildSettings(context_for=("FDA",)),
    prompts: Prompts | None = None,
    use_input_replies: bool = True,
) -> DataFrame:
    """Advance the full build with the available answers and return each exported request's status.

    Rerun with the results of `requests` until none is `pending`; the lists are then written as in
    `full_build`. Successive rounds request diseases, verdicts, choices, and finally context and
    tags. Once a round has any result, its failed and missing requests no longer block the build:
    they are written to `resubmit` and take effect whenever their answers are imported.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    if use_input_replies:
        model = create_model_responder(inputs, outputs, prompts=prompts)
    else:
        empty_replies = spark.createDataFrame([], TABLES["replies"]).limit(0)
        model = Responder(empty_replies, store=outputs.path("replies"), prompts=prompts)
    batches = OfflineBatches(outputs, model, "build_ledger")
    if results_dir:
        batches.import_results(results_dir)
    if batches.awaited() is None:
        offline_model = OfflineModel(model, batches.ledger())
        with suppress(PendingAnswersError):
            create_list_build(
                inputs, outputs, offline_model, settings, save_searches=True
            ).run()
        batches.export(
            union_tables(
                [batches.ledger().limit(0), *offline_model.wanted]
            ).dropDuplicates(CALL_KEYS)
        )
    request_statuses = outputs.save("request_account", batches.account())
    failed_requests = among(
        batches.ledger(), request_statuses.filter("status = 'error'"), CALL_KEYS
    )
    batch_files.export_requests(failed_requests, outputs.path("resubmit"))
    return request_statuses


def _read_input_table(inputs: Inputs, name: str) -> DataFrame:
    """Read an input table with all its columns, including any not in the declared schema."""
    path = inputs.path(name)
    return (
        inputs[name]
        if path.endswith((".tsv", ".csv"))
        else inputs.spark.read.parquet(path)
    )


def export_column_prompts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    base_prompt: str,
    input_column: str = "text",
    table: str = "passages",
) -> DataFrame:
    """Export one prompt per distinct column value, skipping prompts that are already answered."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    model = create_model_responder(inputs, outputs)
    question = questions.build_custom_question(base_prompt, column_named(input_column))
    requests = model.open_requests(_read_input_table(inputs, table), question)
    OfflineBatches(outputs, model, "prompt_ledger").export(requests)
    return batch_files.read_requests(spark, outputs.path("requests"))


def _add_answer_columns(
    rows: DataFrame, column_specs: dict[str, list[str]], model: Responder
) -> DataFrame:
    """Add answer columns from `column_specs`, which maps names to (base prompt, input column).

    Answers are looked up for distinct values only, so `rows` is joined once per input column.
    """
    temp_names = {name: f"_answer_{index}" for index, name in enumerate(column_specs)}
    annotated = rows
    for input_column in dict.fromkeys(
        source_column for _, source_column in column_specs.values()
    ):
        value = column_named(input_column).cast("string").alias("_value")
        values = rows.select(value).filter("_value != ''").distinct()
        for name, (prompt, source_column) in column_specs.items():
            if source_column == input_column:
                question = questions.build_custom_question(
                    prompt, col("_value")
                )._replace(repeats=False)
                values = model.ask(values, question, temp_names[name])
        annotated = attach(annotated.select("*", value), values, ["_value"]).drop(
            "_value"
        )
    for name, temp_name in temp_names.items():
        annotated = annotated.withColumn(name, col(temp_name)).drop(temp_name)
    return annotated


def annotate_column(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    results_dir: str,
    output_column: str,
    base_prompt: str,
    input_column: str = "text",
    table: str = "passages",
) -> DataFrame:
    """Import the results of `export_column_prompts` and add the answers as a new column.

    Rows without a value or an answer get null; failed and missing requests are exported again.
    Writes `TABLE_annotated`, which also includes the columns from all earlier prompts on that
    table. The prompt definitions are stored in `TABLE_prompts`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    model = create_model_responder(inputs, outputs)
    rows = _read_input_table(inputs, table)
    prompts_table = f"{table}_prompts"
    if output_column.lower() in map(str.lower, rows.columns):
        raise ValueError(f"{table} has a column {output_column} of its own")
    OfflineBatches(outputs, model, "prompt_ledger").import_results(results_dir)
    export_column_prompts(spark, data_dir, output_dir, base_prompt, input_column, table)

    column_specs = (
        json.loads(outputs.read(prompts_table).first()[0])
        if outputs.has(prompts_table)
        else {}
    )
    column_specs[output_column] = base_prompt, input_column
    outputs.save(
        prompts_table,
        spark.range(1).select(lit(json.dumps(column_specs)).alias("columns")),
    )
    return outputs.save(
        f"{table}_annotated", _add_answer_columns(rows, column_specs, model)
    )
