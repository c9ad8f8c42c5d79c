"""Resumable builds that persist the output of each step."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if, lit

from labelgraph.operators.enrichment import Responder
from labelgraph.operators.joins import among, attach, union_with_flag
from labelgraph.runtime import materialize, side_by_side, temporary_scratch
from labelgraph.sources.folders import Outputs
from labelgraph.sources.listing import FileTree
from labelgraph.sources.stored import (
    MissingTableError,
    Version,
    current_version,
    stamp,
    write_table,
)

REPORT = "steps"


class IncrementalTransform(NamedTuple):
    """A transform in which `compute` derives each output row from one row of `rows(*inputs)`.

    `compute` must preserve the `keys` columns, which must change whenever a row's result could.
    """

    rows: Callable[..., DataFrame]
    keys: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]

    def __call__(self, *inputs: DataFrame) -> DataFrame:
        return self.compute(self.rows(*inputs))

    def update(self, existing_df: DataFrame, *inputs: DataFrame) -> DataFrame:
        """Return the full result, computing only the keys missing from `existing_df`.

        Rows carried over from `existing_df` are flagged with `_reused`.
        """
        source_df = self.rows(*inputs)
        keys = list(self.keys)
        existing_keys = existing_df.select(*keys, lit(True).alias("known"))
        source_keys = materialize(
            source_df.select(keys).join(existing_keys, keys, "left"), "keys"
        )
        new_keys = materialize(source_keys.filter("known IS NULL"), "new-keys")
        new_df = self.compute(among(source_df, new_keys, keys))
        return union_with_flag(
            "_reused", attach(existing_df, source_keys, keys, "left_semi"), new_df
        )


class Step(NamedTuple):
    """A build step whose output table is saved under `name`.

    `make` receives the upstream tables listed in `needs`. It may also read the tables at the paths
    in `reads` and the raw files in `trees`, and query each responder in `asks` for its listed tasks.
    """

    name: str
    make: Callable[..., DataFrame]
    needs: Sequence[str] = ()
    reads: Sequence[str] = ()
    trees: Sequence[FileTree] = ()
    asks: Mapping[Responder, Sequence[str]] = {}


class _StepResult(NamedTuple):
    table: DataFrame
    action: str
    n_rows: int
    n_reused: int


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:12]


class Build:
    """Runs topologically sorted steps and saves their tables to one output directory.

    A saved step is reused only if it completed and none of its dependencies changed: the
    `settings`, upstream table versions, the path, size and modification time of each input file,
    and each responder's prompts, input replies and whether it has a backend. A step with a failed
    call is never reused. An `IncrementalTransform` step is updated incrementally if only its keys
    changed. Every run writes a `steps` table with each step's action and row counts.
    """

    def __init__(
        self, outputs: Outputs, steps: Sequence[Step], settings: object = None
    ):
        self.outputs = outputs
        self.steps = {step.name: step for step in steps}
        self.settings = settings
        self._stamps: dict[object, object] = {}

    def run(self, *targets: str, reuse: bool = True) -> dict[str, DataFrame]:
        """Bring the target steps (default: all) up to date. Independent steps run concurrently."""
        futures: dict[str, Future[_StepResult]] = {}
        steps = self._needed_for(targets or self.steps)
        self._take_stamps(steps)

        def run_or_reuse(step: Step) -> _StepResult:
            inputs = [futures[name].result().table for name in step.needs]
            saved_version = self._version(step.name) if reuse else None
            if saved_version and saved_version.tag == self._tag(step):
                table = self.outputs.read(step.name)
                n_rows = table.count()
                return _StepResult(table, "reused", n_rows, n_rows)
            with temporary_scratch(self.outputs.spark):
                return self._make(step, inputs, saved_version)

        with ThreadPoolExecutor(len(self.steps)) as pool:
            for step in steps:
                task = inheritable_thread_target(self.outputs.spark)(run_or_reuse)
                futures[step.name] = pool.submit(task, step)
        results = {name: future.result() for name, future in futures.items()}
        self._report(results)
        return {name: result.table for name, result in results.items()}

    def run_step(self, name: str) -> DataFrame:
        """Run a single step from its saved inputs."""
        step = self._step(name)
        missing = [
            upstream for upstream in step.needs if not self.outputs.has(upstream)
        ]
        if missing:
            raise MissingTableError(
                f"step {name} needs the saved output of {', '.join(missing)}"
            )
        self._take_stamps([step])
        with temporary_scratch(self.outputs.spark):
            result = self._make(
                step, [self.outputs.read(upstream) for upstream in step.needs]
            )
        self._report({name: result})
        return result.table

    def _step(self, name: str) -> Step:
        if name not in self.steps:
            raise ValueError(f"no step {name!r}; the steps are {', '.join(self.steps)}")
        return self.steps[name]

    def _needed_for(self, targets: Sequence[str]) -> list[Step]:
        required = {self._step(name).name for name in targets}
        for step in reversed(self.steps.values()):
            if step.name in required:
                required.update(step.needs)
        return [step for step in self.steps.values() if step.name in required]

    def _version(self, name: str) -> Version | None:
        return current_version(self.outputs.spark, self.outputs.path(name))

    def _take_stamps(self, steps: Sequence[Step]) -> None:
        """Fingerprint all external inputs once, before any step reads them."""
        spark, fingerprint_fns = self.outputs.spark, {}
        for step in steps:
            fingerprint_fns |= {
                path: partial(stamp, spark, path) for path in step.reads
            }
            fingerprint_fns |= {
                source: source.stamp for source in (*step.trees, *step.asks)
            }
        self._stamps = dict(
            zip(fingerprint_fns, side_by_side(spark, *fingerprint_fns.values()))
        )

    def _basis(self, step: Step) -> str:
        """Hash the dependencies shared by all of a step's rows.

        Files that supply the rows themselves are excluded.
        """
        table_fingerprints = [self._stamps[path] for path in step.reads if step.needs]
        responder_configs = [
            (responder.backend is None, *map(responder.logged_as, tasks))
            for responder, tasks in step.asks.items()
        ]
        return _digest(self.settings, table_fingerprints, responder_configs)

    def _tag(self, step: Step) -> str:
        versions = [(name, self._version(name).number) for name in step.needs]
        file_fingerprints = [self._stamps[key] for key in (*step.reads, *step.trees)]
        reply_fingerprints = [
            self._stamps[responder][task]
            for responder in step.asks
            for task in step.asks[responder]
        ]
        return f"{self._basis(step)}.{_digest(versions, file_fingerprints, reply_fingerprints)}"

    def _make(
        self,
        step: Step,
        inputs: Sequence[DataFrame],
        saved_version: Version | None = None,
    ) -> _StepResult:
        if (
            saved_version
            and isinstance(step.make, IncrementalTransform)
            and saved_version.tag.startswith(self._basis(step))
        ):
            action = "updated"
            df = step.make.update(self.outputs.read(step.name), *inputs)
        else:
            action = "ran"
            df = step.make(*inputs).withColumn("_reused", lit(False))
        has_failed_calls = any(
            responder.failed_tasks.intersection(tasks)
            for responder, tasks in step.asks.items()
        )
        tag = "calls-failed" if has_failed_calls else self._tag(step)
        observation = Observation()
        metrics = count("*").alias("n_rows"), count_if("_reused").alias("n_reused")
        df = df.observe(observation, *metrics).drop("_reused")
        return _StepResult(
            write_table(df, self.outputs.path(step.name), tag),
            action,
            **observation.get,
        )

    def _report(self, results: dict[str, _StepResult]) -> None:
        rows = [
            {
                "step": name,
                "action": r.action,
                "n_rows": r.n_rows,
                "n_reused": r.n_reused,
            }
            for name, r in results.items()
        ]
        report = self.outputs.spark.createDataFrame(pa.Table.from_pylist(rows))
        self.outputs.save(REPORT, report.coalesce(1))
