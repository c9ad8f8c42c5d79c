"""Pipeline that turns raw labels and approval files into merged and downfilled lists.

    labels ----+                                                  fda_, ema_, pmda_indications
               +-> passages -> mentions -> links -> evidence ->
    approvals -+                                                  fda_contraindications

The three indication lists are merged into `indications`. That table and `fda_contraindications`
feed `training_pairs` and, with `inheritance`, the two downfilled lists. All lists share their
upstream steps, so each file is parsed once and each name is linked once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from labelgraph.functions.text import clean_name
from labelgraph.operators import approvals, downfill, merging
from labelgraph.operators.context import extract_context
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.hierarchy import BROAD_CLASS_CHILDREN
from labelgraph.operators.identifiers import apply_overrides
from labelgraph.operators.joins import union_tables
from labelgraph.operators.linking import link_mentions, tag_drugs
from labelgraph.operators.lookup import MAX_CANDIDATES
from labelgraph.operators.mentions import (
    extract_disease_lists,
    parse_mentions,
    with_extraction_outcome,
)
from labelgraph.operators.ordering import first_row
from labelgraph.operators.questions import CONTEXT, DRUG_TAGS
from labelgraph.operators.search import Searcher, search_for_linking
from labelgraph.operators.sections import mine_labels
from labelgraph.plans.pairs import THROUGH_SERVICES, create_links_step
from labelgraph.plans.searches import SearchCache
from labelgraph.plans.steps import Build, IncrementalTransform, Step
from labelgraph.schemas import (
    CONTRAINDICATION,
    INDICATION,
    PAIR_KEY,
    REGULATORS,
    RELATION_PAIR_KEY,
    RELATIONS,
)
from labelgraph.sources.approvals import to_approval_files, read_approval_files, records
from labelgraph.sources.files import OK, file_status_rows, readable, rejected
from labelgraph.sources.folders import Inputs, Outputs
from labelgraph.sources.labels import to_label_archives
from labelgraph.sources.listing import FileTree

KEPT = "kept"
EVIDENCE_STEPS = ("passages", "evidence")

PASSAGE_KEYS = ["document_id", "row_no"]
MENTION_ORDER = [*PASSAGE_KEYS, "pos"]


@dataclass(frozen=True)
class BuildSettings:
    """Configuration for the list build: outputs, input locations and processing options.

    Raw files are read from the configured folders, falling back to the `label_archives` and
    `approval_files` tables. Only US labels provide contraindications. Clinical context is
    extracted only for indications from the regulators in `context_for`.
    """

    regulators: tuple[str, ...] = REGULATORS
    relations: tuple[str, ...] = RELATIONS
    label_folders: tuple[str, ...] = ()
    ema_folders: tuple[str, ...] = ()
    pmda_folders: tuple[str, ...] = ()
    ema_policy: str = approvals.AUTHORISED
    all_text_blocks: bool = False
    candidates: int = MAX_CANDIDATES
    fanout_limit: int = BROAD_CLASS_CHILDREN
    context_for: tuple[str, ...] = REGULATORS

    def __post_init__(self):
        for selected, allowed in (
            (self.regulators, REGULATORS),
            (self.relations, RELATIONS),
        ):
            if not selected or not set(selected) <= set(allowed):
                raise ValueError(
                    f"expected some of {', '.join(allowed)}, not {selected}"
                )
        if INDICATION not in self.relations and "FDA" not in self.regulators:
            raise ValueError("contraindications come only from FDA")


def list_name(source: str, relation: str) -> str:
    """Return the output table name for a regulator's list, such as `fda_indications`."""
    return f"{source.lower()}_{relation}s"


def create_list_build(
    inputs: Inputs,
    outputs: Outputs,
    model: Responder,
    settings: BuildSettings = BuildSettings(),
    services: Responder | None = None,
    relink: bool = False,
    save_searches: bool = False,
) -> Build:
    """Create the build for all lists selected in `settings`.

    With `services`, name search and id normalization use remote services instead of the input
    tables. Switching such an output folder back to the tables requires `relink`. `save_searches`
    caches search results, so linking can resume after waiting on the model without searching again.
    """
    if not (services or relink) and outputs.has("links"):
        if THROUGH_SERVICES in outputs.read("links").columns:
            raise ValueError(
                f"{outputs.folder} was linked through services: pass them, or relink"
            )
    builder = _ListBuildSteps(inputs, model, settings)
    searcher = SearchCache(inputs, outputs) if save_searches else search_for_linking
    steps = builder.shared_steps(services, searcher) + builder.list_steps()
    return Build(outputs, steps, settings)


def _to_outcome_counts(
    df: DataFrame, step: str, outcome: Column, n_rows: Column | int = 1
) -> DataFrame:
    return df.select(lit(step), outcome, lit(n_rows)).toDF("step", "outcome", "n_rows")


def _outcome_from_status(column: str, success_value: str) -> Column:
    return when(col(column) == success_value, KEPT).otherwise(col(column))


class _LabelSource:
    """Passage source for US labels."""

    step = "labels"

    def __init__(self, inputs: Inputs, settings: BuildSettings):
        self.inputs = inputs
        self.settings = settings
        self.tree = settings.label_folders and FileTree(
            inputs.spark, settings.label_folders
        )

    def parsing(self) -> Step:
        """Create the parsing step. Incremental runs parse only new and changed archives."""
        parse_labels = partial(mine_labels, all_blocks=self.settings.all_text_blocks)
        transform = IncrementalTransform(
            self.archives, ["archive_id", "file_hash"], parse_labels
        )
        if self.tree:
            return Step(self.step, transform, trees=[self.tree])
        return Step(self.step, transform, reads=[self.inputs.path("label_archives")])

    def archives(self) -> DataFrame:
        archives = (
            to_label_archives(self.tree) if self.tree else self.inputs["label_archives"]
        )
        return archives.withColumn("file_hash", xxhash64(*archives.columns))

    def passages(self, parsed: DataFrame) -> DataFrame:
        labels = readable(parsed).withColumns(
            {"source": lit("FDA"), "document_id": col("archive_id"), "row_no": lit(0)}
        )
        sections = [
            col(f"{relation}s").alias(relation) for relation in self.settings.relations
        ]
        return labels.unpivot(
            ["source", *PASSAGE_KEYS, "drug_name"], sections, "relation", "text"
        )

    def tallies(self, parsed: DataFrame) -> DataFrame:
        return _to_outcome_counts(parsed, "files", _outcome_from_status("status", OK))


class _ApprovalSource:
    """Passage source for EU and Japanese approval files."""

    step = "approvals"

    def __init__(self, inputs: Inputs, settings: BuildSettings):
        self.inputs = inputs
        self.settings = settings
        folders = {"EMA": settings.ema_folders, "PMDA": settings.pmda_folders}
        self.wanted = [source for source in folders if source in settings.regulators]
        self.trees = {
            s: FileTree(inputs.spark, folders[s]) for s in self.wanted if folders[s]
        }

    def parsing(self) -> Step:
        input_paths = [self.inputs.path("approval_files")]
        return Step(
            self.step, self.parse, reads=input_paths, trees=list(self.trees.values())
        )

    def files(self, source: str) -> DataFrame:
        tree = self.trees.get(source)
        return (
            to_approval_files(tree, source)
            if tree
            else self.inputs.approval_files(source)
        )

    def parse(self) -> DataFrame:
        return read_approval_files(union_tables(map(self.files, self.wanted)))

    def passages(self, parsed: DataFrame) -> DataFrame:
        eligible = approvals.standardize_approvals(
            records(parsed), self.settings.ema_policy
        )
        indications = eligible.withColumn("relation", lit(INDICATION))
        return indications.withColumnRenamed("file_id", "document_id")

    def tallies(self, parsed: DataFrame) -> DataFrame:
        outcome = when(
            approvals.is_eligible_approval(self.settings.ema_policy), KEPT
        ).otherwise("filtered")
        file_counts = _to_outcome_counts(
            file_status_rows(parsed), "files", _outcome_from_status("status", OK)
        )
        return file_counts.union(
            _to_outcome_counts(records(parsed), "records", outcome)
        )


class _ListBuildSteps:
    """Step definitions for the list build.

    `shared_steps` and `list_steps` assemble the steps. Each method after them computes one table.
    """

    def __init__(self, inputs: Inputs, model: Responder, settings: BuildSettings):
        self.inputs = inputs
        self.model = model
        self.settings = settings
        self.overrides = [inputs.path("drug_overrides")]
        self.has_labels = "FDA" in settings.regulators
        self.has_approvals = set(settings.regulators) != {"FDA"}
        source_flags = {
            _LabelSource: self.has_labels,
            _ApprovalSource: self.has_approvals,
        }
        self.sources = [
            source_cls(inputs, settings)
            for source_cls, enabled in source_flags.items()
            if enabled
        ]

    def shared_steps(
        self, services: Responder | None, searcher: Searcher
    ) -> list[Step]:
        parse_step_names = [source.step for source in self.sources]
        return [
            *(source.parsing() for source in self.sources),
            *(Step(f"rejected_{name}", rejected, [name]) for name in parse_step_names),
            Step(
                "passages",
                self.passages,
                parse_step_names,
                asks={self.model: RELATIONS},
            ),
            Step("mentions", self.mentions, ["passages"]),
            create_links_step(
                self.inputs, self.model, self.settings.candidates, services, searcher
            ),
            Step("evidence", self.evidence, ["mentions", "links"], self.overrides),
            Step("row_counts", self.row_counts, [*EVIDENCE_STEPS, *parse_step_names]),
            Step(
                "inheritance",
                self.inheritance,
                reads=[self.inputs.path("ontology_edges")],
            ),
        ]

    def list_steps(self) -> list[Step]:
        def create_list_step(source: str, relation: str) -> Step:
            transform = partial(self.regulator_list, source, relation)
            tasks = [CONTEXT] if relation == INDICATION else list(DRUG_TAGS.values())
            return Step(
                list_name(source, relation),
                transform,
                EVIDENCE_STEPS,
                asks={self.model: tasks},
            )

        steps, asserted_steps = [], {}
        if INDICATION in self.settings.relations:
            steps = [
                create_list_step(source, INDICATION)
                for source in self.settings.regulators
            ]
            asserted_steps[INDICATION] = Step(
                "indications", self.merged, [step.name for step in steps]
            )
        if CONTRAINDICATION in self.settings.relations and self.has_labels:
            asserted_steps[CONTRAINDICATION] = create_list_step("FDA", CONTRAINDICATION)
        for relation, step in asserted_steps.items():
            dependencies = [step.name, "inheritance"]
            nodes_path = self.inputs.path("ontology_nodes")
            steps += [
                step,
                Step(
                    f"{relation}s_downfilled",
                    self.downfilled,
                    dependencies,
                    [nodes_path],
                ),
            ]
        dependencies = [step.name for step in asserted_steps.values()]
        return [*steps, Step("training_pairs", self.training_pairs, dependencies)]

    def passages(self, *parsed: DataFrame) -> DataFrame:
        """Return the selected sections and eligible records with the model's raw disease lists."""
        passages = union_tables(
            source.passages(files) for source, files in zip(self.sources, parsed)
        )
        return extract_disease_lists(passages, self.model)

    def mentions(self, passages: DataFrame) -> DataFrame:
        """Return one row per listed disease, dropping `text` to reduce downstream shuffle size."""
        return parse_mentions(passages.drop("text"))

    def evidence(self, mentions: DataFrame, links: DataFrame) -> DataFrame:
        """Return mentions with their final ids and an `outcome`: `kept` or the drop reason.

        Overrides only correct existing links. A drug that could not be linked is still excluded.
        """
        linked = link_mentions(mentions, links).withColumn("linked_id", col("drug_id"))
        if self.has_approvals:
            linked = apply_overrides(
                linked, self.inputs["drug_overrides"].filter("source != 'FDA'")
            )
        outcome = (
            when(col("linked_id").isNull(), "unlinked_drug")
            .when(col("disease_id").isNull(), "unlinked_disease")
            .when(col("drug_id").isNull(), "withdrawn_by_override")
            .otherwise(KEPT)
        )
        return linked.withColumn("outcome", outcome).drop("linked_id", "override_id")

    def regulator_list(
        self, source: str, relation: str, passages: DataFrame, evidence: DataFrame
    ) -> DataFrame:
        """Return the first mention of each pair, with its text and its context or drug tags."""
        in_list = (col("source") == source) & (col("relation") == relation)
        valid_mentions = evidence.filter(in_list & (col("outcome") == KEPT)).drop(
            "outcome"
        )
        texts = passages.filter(in_list).select(*PASSAGE_KEYS, "text")
        pairs = first_row(valid_mentions, PAIR_KEY, MENTION_ORDER).join(
            texts, PASSAGE_KEYS
        )
        if relation == CONTRAINDICATION:
            return tag_drugs(pairs, clean_name("drug_name"), self.model)
        if source in self.settings.context_for:
            return extract_context(pairs, self.model)
        return pairs.withColumn("context", lit(None).cast("string"))

    def merged(self, *lists: DataFrame) -> DataFrame:
        """Merge the indication lists, deduplicating pairs by regulator precedence."""
        edges = merging.union_sources(dict(zip(self.settings.regulators, lists)))
        return merging.merge_lists(edges, *MENTION_ORDER)

    def inheritance(self) -> DataFrame:
        """Return the descendants that inherit each disease's edges."""
        return downfill.inheritance(
            self.inputs["ontology_edges"], self.settings.fanout_limit
        )

    def downfilled(self, asserted: DataFrame, descendants: DataFrame) -> DataFrame:
        """Return the asserted pairs plus the pairs inferred for descendant diseases."""
        nodes = self.inputs["ontology_nodes"]
        order = merging.precedence_order(*MENTION_ORDER)
        return downfill.downfill(asserted, descendants, nodes, order, RELATION_PAIR_KEY)

    def training_pairs(self, *asserted: DataFrame) -> DataFrame:
        """Build labelled training pairs from the asserted lists, before downfill."""
        return merging.build_labelled_pairs(union_tables(asserted))

    def row_counts(
        self, passages: DataFrame, evidence: DataFrame, *parsed: DataFrame
    ) -> DataFrame:
        """Count rows by step and outcome (`kept` or the drop reason)."""
        mention_counts = evidence.groupBy(
            "source", *RELATION_PAIR_KEY, "outcome"
        ).count()
        pairs = mention_counts.filter(col("outcome") == KEPT)
        outcome_counts = [
            *(source.tallies(files) for source, files in zip(self.sources, parsed)),
            _to_outcome_counts(
                with_extraction_outcome(passages),
                "passages",
                _outcome_from_status("outcome", "found"),
            ),
            _to_outcome_counts(
                mention_counts, "mentions", col("outcome"), col("count")
            ),
            _to_outcome_counts(pairs, "pairs", lit(KEPT)),
            _to_outcome_counts(pairs, "pairs", lit("repeated"), col("count") - 1),
        ]
        return (
            union_tables(outcome_counts)
            .groupBy("step", "outcome")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
