"""End-to-end jobs: per-regulator lists, the full build and releases."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from labelgraph.operators import tracing
from labelgraph.operators.calling import Backend, CallPolicy
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.joins import union_tables
from labelgraph.operators.linking import tag_rows
from labelgraph.operators.merging import EVIDENCE_COLUMNS, merge_lists
from labelgraph.operators.questions import DRUG_TAGS, Prompts, sufficiency
from labelgraph.operators.services import fetch_equivalences
from labelgraph.plans import release
from labelgraph.plans.answers import (
    Services,
    create_model_responder,
    create_service_responder,
)
from labelgraph.plans.lists import (
    KEPT,
    MENTION_ORDER,
    BuildSettings,
    create_list_build,
    list_name,
)
from labelgraph.plans.pairs import create_pair_build
from labelgraph.plans.release import Graphs
from labelgraph.schemas import (
    CONTRAINDICATION,
    ENTITY_TYPES,
    INDICATION,
    PAIR_KEY,
    RELATION_PAIR_KEY,
    RELATIONS,
)
from labelgraph.sources.folders import Inputs, Outputs

LABELLED_PAIR = (*PAIR_KEY, "drug_label", "disease_label")
DOWNFILLED = [f"{relation}s_downfilled" for relation in RELATIONS]


def _build_one_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model: Responder | None,
    source: str,
    relation: str = INDICATION,
    last_step: str | None = None,
) -> DataFrame:
    """Rebuild one list from scratch, including its quarantine table and dropped-row counts."""
    inputs = Inputs(spark, data_dir)
    settings = BuildSettings((source,), (relation,))
    build = create_list_build(
        inputs,
        Outputs(spark, output_dir),
        model or Responder(inputs["replies"]),
        settings,
    )
    last_step = last_step or list_name(source, relation)
    quarantine_step = "rejected_labels" if source == "FDA" else "rejected_approvals"
    return build.run(last_step, quarantine_step, "row_counts", reuse=False)[last_step]


def fda_indications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Responder | None = None,
) -> DataFrame:
    """Build the US indication pairs, with clinical context, from raw label archives."""
    pairs = _build_one_list(spark, data_dir, output_dir, model, "FDA")
    return pairs.selectExpr(
        *LABELLED_PAIR,
        "document_id AS archive_id",
        "drug_name",
        "disease_name",
        "text",
        "context",
    )


def _select_approval_columns(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        *LABELLED_PAIR,
        "document_id AS file_id",
        "row_no",
        "drug_name",
        "disease_name",
        "text",
    )


def ema_indications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Responder | None = None,
) -> DataFrame:
    """Build the EU indication pairs, with curated drug IDs, from approval workbooks."""
    return _select_approval_columns(
        _build_one_list(spark, data_dir, output_dir, model, "EMA")
    )


def pmda_indications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Responder | None = None,
) -> DataFrame:
    """Build the Japanese indication pairs, with curated drug IDs, from approval CSV files."""
    return _select_approval_columns(
        _build_one_list(spark, data_dir, output_dir, model, "PMDA")
    )


def fda_contraindications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Responder | None = None,
) -> DataFrame:
    """Build the US contraindication pairs with drug tags and propagate them to subclasses."""
    pairs = _build_one_list(
        spark,
        data_dir,
        output_dir,
        model,
        "FDA",
        CONTRAINDICATION,
        "contraindications_downfilled",
    )
    return pairs.selectExpr(
        *LABELLED_PAIR,
        "inferred",
        "document_id AS archive_id",
        "disease_name",
        *DRUG_TAGS,
    )


def full_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BuildSettings = BuildSettings(),
    backend: Backend | None = None,
    policy: CallPolicy = CallPolicy(),
    services: Services | None = None,
    reuse: bool = True,
    prompts: Prompts | None = None,
    relink: bool = False,
) -> DataFrame:
    """Run the pipeline from raw files to downfilled lists, saving each step under its name.

    Rerunning with the same `output_dir` produces the same rows as a fresh build. Only steps that
    were interrupted, had failed calls, or have new files, replies, prompts or a new `backend` are
    recomputed; `reuse=False` reruns all steps. In both cases, previously answered requests are not
    resent to the `backend`. A build linked through `services` requires them on later runs unless
    `relink` is set.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    model = create_model_responder(inputs, outputs, backend, policy, prompts)
    service_responder = create_service_responder(inputs, outputs, services, policy)
    build = create_list_build(
        inputs, outputs, model, settings, service_responder, relink
    )
    return _union_list_pairs(build.run(reuse=reuse))


def _union_list_pairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    list_dfs = [tables[name] for name in DOWNFILLED if name in tables]
    return union_tables(
        df.select(*RELATION_PAIR_KEY, "source", "inferred") for df in list_dfs
    )


def update_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BuildSettings = BuildSettings(),
    backend: Backend | None = None,
    policy: CallPolicy = CallPolicy(),
    prompts: Prompts | None = None,
    services: Services | None = None,
    relink: bool = False,
) -> DataFrame:
    """Incrementally update the build in `output_dir` and return each pair's change status.

    Only new archives are parsed and only names with new replies are relinked; the `steps` table
    records the reused row counts. Only unanswered requests are sent to the `services`.
    """
    outputs = Outputs(spark, output_dir)
    previous_tables = {
        name: outputs.read(name) for name in DOWNFILLED if outputs.has(name)
    }
    options = {"services": services, "prompts": prompts, "relink": relink}
    current_pairs = full_build(
        spark, data_dir, outputs.folder, settings, backend, policy, **options
    )
    return tracing.compare_pair_versions(
        (
            _union_list_pairs(previous_tables)
            if previous_tables
            else current_pairs.limit(0)
        ),
        current_pairs,
    )


def trace_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace every pair of the build in `output_dir` back to its source documents.

    Reads the saved linked mentions and transitive closure. Runs a full build first only if no
    downfilled lists exist.
    """
    outputs = Outputs(spark, output_dir)
    if not any(map(outputs.has, DOWNFILLED)):
        full_build(spark, data_dir, outputs.folder)
    evidence = outputs.read("evidence").filter(col("outcome") == KEPT)
    return tracing.trace_pairs(evidence, outputs.read("inheritance"))


def release_from_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BuildSettings = BuildSettings(),
    backend: Backend | None = None,
    policy: CallPolicy = CallPolicy(),
    prompts: Prompts | None = None,
    services: Services | None = None,
    graphs: Graphs = release.OUTSIDE_GRAPHS,
    relink: bool = False,
) -> DataFrame:
    """Build a complete `release` from raw files and return its merged indications.

    Each indication includes its clinical context, the model's assessment of whether the disease
    label is `sufficient`, and its current preferred IDs. Steps are saved as in `full_build`.
    The reports compare the indications against the external `graphs`.
    """
    if set(settings.relations) != set(RELATIONS) or "FDA" not in settings.regulators:
        raise ValueError("a release needs both indications and FDA's contraindications")
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    inputs.require(*release.LOOKUP_TABLES, *([] if services else ["equivalences"]))
    model = create_model_responder(inputs, outputs, backend, policy, prompts)
    service_responder = create_service_responder(inputs, outputs, services, policy)
    path = outputs.path("release")
    tables = create_list_build(
        inputs, outputs, model, settings, service_responder, relink
    ).run()
    ids = tables["indications"].select(explode(array(*PAIR_KEY)))
    equivalences = service_responder and fetch_equivalences(ids, service_responder)
    merged = {
        "indications": tag_rows(
            tables["indications"], sufficiency(), model, "sufficient"
        ),
        "contraindications": merge_lists(
            tables["fda_contraindications"], *MENTION_ORDER
        ),
    }
    inheritance = tables["inheritance"]
    release.publish(
        inputs, path, merged, lambda: inheritance, graphs, MENTION_ORDER, equivalences
    )
    return release.read_asset(spark, path, "indications_renormalized").select(
        *PAIR_KEY,
        "source",
        *EVIDENCE_COLUMNS,
        "context",
        "sufficient",
        *(
            f"{prefix}_{entity_type}"
            for entity_type in ENTITY_TYPES
            for prefix in ("curie", "curie_label")
        ),
    )


def released_pairs(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return the downfilled pairs of a published release, with preferred IDs for indications."""
    read_asset = partial(
        release.read_asset, spark, Outputs(spark, release_dir).path("release")
    )
    curie_columns = [f"curie_{entity_type}" for entity_type in ENTITY_TYPES]
    renormalized = read_asset("indications_renormalized").select(
        *RELATION_PAIR_KEY, *curie_columns
    )
    pairs = _union_list_pairs({name: read_asset(name) for name in DOWNFILLED})
    return pairs.join(renormalized, RELATION_PAIR_KEY, "left")


def build_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Responder | None = None,
    step: str | None = None,
) -> DataFrame:
    """Build linked pairs from extracted passages, resuming from any steps saved in `output_dir`.

    If `step` is set (`mentions`, `links` or `pairs`), only that step runs, from its saved inputs.
    """
    inputs = Inputs(spark, data_dir)
    build = create_pair_build(
        inputs, Outputs(spark, output_dir), model or Responder(inputs["replies"])
    )
    return build.run_step(step) if step else build.run()["pairs"]


def build_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a complete `release` (lists, training table and reports) and return its manifest."""
    return release.build_release(
        Inputs(spark, data_dir), Outputs(spark, output_dir).path("release")
    )
