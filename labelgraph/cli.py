"""The command line: list the jobs, run one, or run the build from raw files."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from labelgraph.operators.approvals import AUTHORISED, NOT_REFUSED
from labelgraph.operators.calling import CallPolicy
from labelgraph.plans.answers import create_model_responder, create_service_responder
from labelgraph.plans.lists import BuildSettings, create_list_build
from labelgraph.plans.steps import REPORT
from labelgraph.queries import (
    builds,
    extraction,
    files,
    hierarchy,
    learning,
    linking,
    merging,
    offline,
    reports,
    streams,
)
from labelgraph.runtime import SESSION_SETTINGS
from labelgraph.schemas import REGULATORS
from labelgraph.sources.folders import Inputs, Outputs

JOB_MODULES = (
    builds,
    offline,
    files,
    extraction,
    linking,
    merging,
    hierarchy,
    reports,
    streams,
    learning,
)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _prompts(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text("utf-8"))


# Parsers for job option values, keyed by the parameter's type annotation.
OPTION_PARSERS: dict[str, Callable[[str], Any]] = {
    "str": str,
    "int": int,
    "bool": {"true": True, "false": False}.__getitem__,
    "datetime": _instant,
    "Backend": pkgutil.resolve_name,
    "Services": pkgutil.resolve_name,
    "Prompts": _prompts,
    "Graphs": lambda names: {name: name for name in names.split(",")},
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("labelgraph", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run one job and save its rows as `result`")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument("output_dir")
    run.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="the job's further parameters"
    )

    build = subparsers.add_parser(
        "build", help="build all lists, going on from any saved steps"
    )
    build.set_defaults(command=_build)
    build.add_argument("data_dir", help="folder of the input tables")
    build.add_argument("output_dir")
    for source in ("label", "ema", "pmda"):
        build.add_argument(
            f"--{source}-folders", nargs="+", default=[], help="raw files to read"
        )
    build.add_argument(
        "--regulators", nargs="+", choices=REGULATORS, default=REGULATORS
    )
    build.add_argument(
        "--ema-policy", choices=[AUTHORISED, NOT_REFUSED], default=AUTHORISED
    )
    build.add_argument("--fanout-limit", type=int, default=BuildSettings.fanout_limit)
    build.add_argument(
        "--backend", type=pkgutil.resolve_name, help="the model, as module:callable"
    )
    build.add_argument(
        "--services", type=pkgutil.resolve_name, help="the name services, likewise"
    )
    build.add_argument(
        "--relink", action="store_true", help="link by the tables after services"
    )
    build.add_argument(
        "--prompts", type=_prompts, help="a JSON file of templates by task"
    )
    build.add_argument("--calls-per-minute", type=float, default=CallPolicy.per_minute)
    scope = build.add_mutually_exclusive_group()
    scope.add_argument("--step", help="run only this step, from its saved inputs")
    scope.add_argument(
        "--fresh", action="store_true", help="run finished steps again too"
    )
    return parser


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("labelgraph")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def _list_jobs(_args: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _parse_job_options(job: Callable, raw_options: Sequence[str]) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    options = {}
    for name, _, text in (option.partition("=") for option in raw_options):
        try:
            options[name] = OPTION_PARSERS[
                parameters[name].annotation.removesuffix(" | None")
            ](text)
        except (KeyError, ValueError) as error:
            raise SystemExit(f"{job.__name__} cannot take {name}={text}") from error
    return options


def _run_job(args: argparse.Namespace) -> None:
    job = jobs()[args.job]
    options = _parse_job_options(job, args.options)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.output_dir
    spark = _get_spark_session()
    Outputs(spark, args.output_dir).save(
        "result", job(spark, args.data_dir, **options)
    ).show()


def _build(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    inputs = Inputs(spark, args.data_dir)
    outputs = Outputs(spark, args.output_dir)
    settings = BuildSettings(
        regulators=tuple(args.regulators),
        label_folders=tuple(args.label_folders),
        ema_folders=tuple(args.ema_folders),
        pmda_folders=tuple(args.pmda_folders),
        ema_policy=args.ema_policy,
        fanout_limit=args.fanout_limit,
    )
    policy = CallPolicy(per_minute=args.calls_per_minute)
    model = create_model_responder(inputs, outputs, args.backend, policy, args.prompts)
    services = create_service_responder(inputs, outputs, args.services, policy)
    build = create_list_build(inputs, outputs, model, settings, services, args.relink)
    if args.step:
        build.run_step(args.step)
    else:
        build.run(reuse=not args.fresh)
    outputs.read(REPORT).show(len(build.steps), truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.command(args)
