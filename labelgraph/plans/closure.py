"""Compute the ontology's transitive closure or condensed graph on demand, or save it for reuse."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from labelgraph.operators import cycles, downfill, hierarchy
from labelgraph.sources.folders import Inputs, Outputs
from labelgraph.sources.stored import (
    MissingTableError,
    finished_versions,
    stamp,
    write_table,
)

CLOSURE = "closure"
CONDENSED_TABLES = ("term_groups", "group_links")


def _fingerprint_ontology(inputs: Inputs) -> str:
    ontology_stamp = stamp(inputs.spark, inputs.path("ontology_edges"))
    return hashlib.sha256(repr(ontology_stamp).encode()).hexdigest()[:12]


def _tag(inputs: Inputs, fanout_limit: int | None) -> str:
    return f"fanout-{fanout_limit}-{_fingerprint_ontology(inputs)}"


def _read_saved_table(
    outputs: Outputs, name: str, tag: str, error_detail: str = ""
) -> DataFrame:
    for version in finished_versions(outputs.spark, outputs.path(name)):
        if version.tag == tag:
            return outputs.spark.read.parquet(version.folder)
    raise MissingTableError(
        f"no {name} of this ontology{error_detail} at {outputs.path(name)}"
    )


def save_closure(
    inputs: Inputs,
    outputs: Outputs,
    fanout_limit: int | None,
    roots: DataFrame | None = None,
) -> DataFrame:
    """Write `closure`, tagged with its inputs. Other jobs cannot reuse one restricted to `roots`."""
    tag = _tag(inputs, fanout_limit) if roots is None else "rooted"
    return write_table(
        get_closure(inputs, None, fanout_limit, roots), outputs.path(CLOSURE), tag
    )


def get_closure(
    inputs: Inputs,
    closure_dir: str | None = None,
    fanout_limit: int | None = None,
    roots: DataFrame | None = None,
) -> DataFrame:
    """Return `ancestor, descendant, depth` rows for at least the `roots`, or for all terms.

    If `closure_dir` is set, read the closure from there. It must have been saved from the same
    ontology version with the same `fanout_limit`.
    """
    if closure_dir is None:
        links = hierarchy.subclass_links(inputs["ontology_edges"])
        return hierarchy.descendants(links, roots, fanout_limit)
    outputs = Outputs(inputs.spark, closure_dir)
    return _read_saved_table(
        outputs, CLOSURE, _tag(inputs, fanout_limit), f" with {fanout_limit=}"
    )


def heirs(
    inputs: Inputs,
    closure_dir: str | None = None,
    fanout_limit: int = hierarchy.BROAD_CLASS_CHILDREN,
    roots: DataFrame | None = None,
) -> DataFrame:
    """Return the result of `get_closure` in the schema that downfill expects."""
    return downfill.closure_to_descendants(
        get_closure(inputs, closure_dir, fanout_limit, roots)
    )


def get_condensed_graph(
    inputs: Inputs, groups_dir: str | None = None
) -> cycles.CondensedGraph:
    """Return the ontology with cycles condensed. If `groups_dir` is set, it must be saved there."""
    if groups_dir is None:
        return cycles.condense(hierarchy.subclass_links(inputs["ontology_edges"]))
    outputs = Outputs(inputs.spark, groups_dir)
    tag = _fingerprint_ontology(inputs)
    return cycles.CondensedGraph(
        *(_read_saved_table(outputs, name, tag) for name in CONDENSED_TABLES)
    )


def save_condensed_graph(inputs: Inputs, outputs: Outputs) -> cycles.CondensedGraph:
    """Write `term_groups` and `group_links`, tagged with the ontology fingerprint."""
    tag = _fingerprint_ontology(inputs)
    tables = zip(CONDENSED_TABLES, get_condensed_graph(inputs))
    return cycles.CondensedGraph(
        *(write_table(df, outputs.path(name), tag) for name, df in tables)
    )
