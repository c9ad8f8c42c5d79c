"""Jobs that extract diseases, qualifiers and tags from passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from labelgraph.functions.text import (
    clean_name,
    has_text,
    normalize_whitespace,
    render_template,
    strip_markup,
)
from labelgraph.operators import (
    call_log,
    cleaning,
    context,
    dictionary,
    linking,
    mentions,
    questions,
)
from labelgraph.operators.calling import Backend, CallPolicy
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.joins import attach, flag_membership, union_tables
from labelgraph.operators.questions import Prompts
from labelgraph.plans.answers import index_answers, create_model_responder
from labelgraph.runtime import materialize, side_by_side
from labelgraph.schemas import INDICATION
from labelgraph.sources import batch_files
from labelgraph.sources.folders import Inputs, Outputs

BATCH_CONTEXT_PROMPT = "Describe each indication as JSON.\n\nInput: {text}"


def _get_indication_passages(inputs: Inputs) -> DataFrame:
    return context.with_request_key(
        inputs["passages"].filter(col("relation") == INDICATION)
    )


def normalize_passage_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passage with whitespace normalized (`tidy`) and markup stripped (`plain`)."""
    return Inputs(spark, data_dir)["passages"].select(
        "passage_id",
        normalize_whitespace("text").alias("tidy"),
        strip_markup("text").alias("plain"),
    )


def ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ingredient sets on US labels, giving each a canonical spelling."""
    return cleaning.deduplicate_ingredient_sets(
        Inputs(spark, data_dir)["passages"].filter("source = 'FDA'")
    )


def extract_mentions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Responder | None = None,
) -> DataFrame:
    """Extract disease mentions from each passage with the model, one row per mention.

    Writes the raw `disease_lists` and the cleaned `mentions`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    extracted = mentions.extract_disease_lists(
        inputs["passages"], model or Responder(inputs["replies"])
    )
    disease_lists = outputs.save("disease_lists", extracted.drop("text", "mined_at"))
    columns = ("passage_id", "pos", "source", "relation", "drug_name", "disease_name")
    return outputs.save(
        "mentions", mentions.parse_mentions(disease_lists).select(*columns)
    )


def extraction_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passages by extraction outcome for each regulator and relation."""
    inputs = Inputs(spark, data_dir)
    return mentions.count_extraction_outcomes(
        inputs["passages"], Responder(inputs["replies"])
    )


def split_list_literals(
    spark: SparkSession, data_dir: str, model: Responder | None = None
) -> DataFrame:
    """Split bracketed and pipe-delimited disease lists into uppercase items.

    Each item has a `preventative` flag.
    """
    inputs = Inputs(spark, data_dir)
    items = mentions.extract_list_items(
        inputs["passages"], model or Responder(inputs["replies"])
    )
    return items.select("passage_id", "pos", "item", "preventative")


def lexicon_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disease names in all passages by dictionary lookup, without a model."""
    inputs = Inputs(spark, data_dir)
    matches = dictionary.find_lexicon_mentions(inputs["passages"], inputs["lexicon"])
    return matches.select("passage_id", "word_pos", "phrase", "curie", "n_curies")


def clinical_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Responder | None = None,
) -> DataFrame:
    """Extract the clinical qualifiers of each indication, parsing each distinct response once.

    Also uses the `replies` in the output directory. Responses that do not match the expected JSON
    schema are written to `unparsable_context`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    passages = _get_indication_passages(inputs)
    model = model or create_model_responder(inputs, outputs)
    distinct_texts = passages.select("request_key", "text").dropDuplicates(
        ["request_key"]
    )
    responses = context.extract_context(distinct_texts, model, "request_key")
    parsed = materialize(
        context.parse_context(responses.drop("text").filter("context IS NOT NULL")),
        "context",
    )
    outputs.save("unparsable_context", parsed.filter("entries IS NULL").drop("entries"))
    with_context = attach(passages, parsed, ["request_key"], "inner")
    return context.explode_context(with_context.select("passage_id", "entries"))


def tag_drugs(
    spark: SparkSession, data_dir: str, model: Responder | None = None
) -> DataFrame:
    """Flag the drug names that are allergy-test allergens or diagnostic agents."""
    inputs = Inputs(spark, data_dir)
    by_name = inputs["passages"].groupBy(clean_name("drug_name").alias("name"))
    name_counts = by_name.agg(count("*").alias("n_passages")).filter(has_text("name"))
    return linking.compute_drug_tags(name_counts, model or Responder(inputs["replies"]))


def enrich_passages(
    spark: SparkSession,
    data_dir: str,
    backend: Backend,
    output_dir: str | None = None,
    policy: CallPolicy = CallPolicy(),
    prompts: Prompts | None = None,
) -> DataFrame:
    """Run a model over all passages, calling it only for requests with no cached response.

    New responses are appended to `replies` in the output directory for reuse by later runs.
    """
    inputs = Inputs(spark, data_dir)
    model = create_model_responder(
        inputs, Outputs(spark, output_dir), backend, policy, prompts
    )
    passages = context.with_request_key(inputs["passages"])
    enriched = model.ask(
        passages, questions.diseases("request_key"), "response", origin="origin"
    )
    return enriched.select("passage_id", "request_key", "origin", "response")


def annotate_passages(
    spark: SparkSession,
    data_dir: str,
    backend: Backend | None,
    output_dir: str | None = None,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Annotate each passage with diseases, clinical context and drug tags from a live model.

    Writes `annotated_passages` and appends to `replies`. Passages whose `outcome` is `failed` are
    retried on the next run with the same output directory.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    model = create_model_responder(inputs, outputs, backend, policy)
    disease_lists = mentions.with_extraction_outcome(
        mentions.extract_disease_lists(inputs["passages"], model)
    )
    disease_lists = materialize(disease_lists, "disease-lists")
    is_indication = col("relation").eqNullSafe(INDICATION)
    with_context = union_tables(
        [
            context.extract_context(disease_lists.filter(is_indication), model),
            disease_lists.filter(~is_indication),
        ]
    )
    with_context = materialize(with_context.drop("text"), "described")
    tagged = linking.tag_drugs(
        with_context, nullif(clean_name("drug_name"), lit("")), model
    )
    columns = (
        "passage_id",
        "relation",
        "outcome",
        "n_mentions",
        "disease_list",
        "context",
    )
    return outputs.save(
        "annotated_passages", tagged.select(*columns, *questions.DRUG_TAGS)
    )


def annotate_from_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the logged responses once and use them to annotate all passages without a model.

    Writes the bucketed table `answer_index`. Until the log changes, builds and model runs with the
    same output directory look up responses there, which avoids aggregating or shuffling the log.
    """
    outputs = Outputs(spark, output_dir)
    index_answers(Inputs(spark, data_dir), outputs)
    return annotate_passages(spark, data_dir, None, outputs.folder)


def export_batch_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prompt: str = BATCH_CONTEXT_PROMPT,
    batch_size: int = batch_files.REQUESTS_PER_FILE,
) -> DataFrame:
    """Write the pending clinical-context requests to `requests` for batch inference.

    With a custom `prompt`, request keys are suffixed with `@` and the prompt's hash. Their
    responses are reused only by jobs that use the same prompt for the `context` task.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    prompt_overrides = (
        {} if prompt == BATCH_CONTEXT_PROMPT else {questions.CONTEXT: prompt}
    )
    model = create_model_responder(inputs, outputs, prompts=prompt_overrides)
    task = model.logged_as(questions.CONTEXT)
    requests = _get_indication_passages(inputs).select(
        lit(task).alias("task"), col("request_key").alias("request"), "text"
    )
    pending = call_log.get_unanswered_requests(requests, model.log(), task)
    key = concat("request", lit(task.removeprefix(questions.CONTEXT)))
    prompts = pending.select(
        key.alias("request_key"), render_template(prompt).alias("prompt")
    )
    batch_files.export_requests(prompts, outputs.path("requests"), batch_size)
    return batch_files.read_requests(spark, outputs.path("requests"))


def import_batch_results(
    spark: SparkSession, data_dir: str, results_dir: str, output_dir: str
) -> DataFrame:
    """Append batch results to `replies` in the directory their requests were exported to.

    Later jobs reuse the responses, and the next export skips the answered requests. The import is
    idempotent. Returns each passage's `origin`: `stored` if its response is in the input log,
    `batch` if it is only in the output directory, otherwise `pending`. Writes `rejected_results`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    model = create_model_responder(inputs, outputs)
    lines = batch_files.read_results(spark, results_dir)
    exported_keys = batch_files.read_exported_keys(spark, outputs.path("requests"))
    results = flag_membership(
        lines.filter("readable"), "request", exported_keys, "known"
    )
    task = concat(lit(questions.CONTEXT), regexp_extract("request", "@.*", 0))
    call_columns = {"task": task, "request": substring_index("request", "@", 1)}
    model.remember_calls(results.filter("known").withColumns(call_columns))
    rejected = union_tables([lines.filter("NOT readable"), results.filter("NOT known")])
    outputs.save("rejected_results", batch_files.add_rejection_reason(rejected))

    recorded_keys = call_log.get_latest_answers(
        model.recorded, questions.CONTEXT
    ).select("request")
    responses = call_log.get_latest_answers(model.log(), questions.CONTEXT)
    responses = flag_membership(responses, "request", recorded_keys, "recorded")
    origin = when(col("recorded"), "stored").when(~col("recorded"), "batch")
    return attach(
        _get_indication_passages(inputs), responses, {"request_key": "request"}
    ).select(
        "passage_id",
        "request_key",
        origin.otherwise("pending").alias("origin"),
        "response",
    )


def attach_batch_results(
    spark: SparkSession, data_dir: str, results_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the clinical-context batch results in `results_dir` to passages on the request key.

    Appends successful responses to `replies`. Writes `unreadable_lines`, and `resubmit` with the
    requests that failed or have no result.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    lines = batch_files.read_results(spark, results_dir)
    passages = _get_indication_passages(inputs).select("passage_id", "request_key")
    context_replies = outputs.save_all(
        context_replies=call_log.attach_responses(passages, lines.filter("readable")),
        unreadable_lines=lines.filter("NOT readable").select("file_name", "line"),
    )["context_replies"]
    succeeded = context_replies.filter(call_log.succeeded()).withColumnRenamed(
        "request_key", "request"
    )
    create_model_responder(inputs, outputs).remember(questions.CONTEXT, succeeded)
    failed = context_replies.filter(~call_log.succeeded())
    outputs.save("resubmit", failed.select("request_key", "n_attempts").distinct())
    return context_replies.drop("request_key")


def finish_batch(
    spark: SparkSession, data_dir: str, results_dir: str, output_dir: str
) -> DataFrame:
    """Import batch results, extract their clinical context and re-export pending requests.

    Returns the rows of `import_batch_results` with `n_qualifiers` and `exported_again`.
    """
    passages = import_batch_results(spark, data_dir, results_dir, output_dir)
    qualifiers, requests = side_by_side(
        spark,
        lambda: clinical_context(spark, data_dir, output_dir),
        lambda: export_batch_requests(spark, data_dir, output_dir),
    )
    qualifier_counts = qualifiers.groupBy("passage_id").agg(
        count("*").alias("n_qualifiers")
    )
    with_counts = passages.join(qualifier_counts, "passage_id", "left").fillna(
        0, "n_qualifiers"
    )
    return flag_membership(
        with_counts, "request_key", requests.select("request_key"), "exported_again"
    )
