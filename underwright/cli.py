"""Command-line interface that exposes each job as a subcommand and its keyword parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import Period
from underwright.errors import DataError
from underwright.models.search import Between, Ranges
from underwright.models.store import ModelRegistry
from underwright.operators.review import get_queue_entry
from underwright.plans import (
    backtesting,
    candidates,
    decisions,
    explanation,
    features,
    ingestion,
    monitoring,
    portfolio,
    preparation,
    profiling,
    risk,
    scoring,
    studies,
    training,
    variables,
)
from underwright.session import start_session
from underwright.sources.csv_files import write_csv
from underwright.sources.extracts import read_csv_applications
from underwright.streaming import portfolio as streaming_portfolio
from underwright.streaming import scoring as streaming_scoring

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingestion,
    features,
    profiling,
    portfolio,
    risk,
    variables,
    preparation,
    candidates,
    training,
    studies,
    scoring,
    decisions,
    backtesting,
    monitoring,
    explanation,
    streaming_scoring,
    streaming_portfolio,
)


def _is_job(member: Any) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return inspect.getfullargspec(member).args == ["spark", "data_dir"]


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return all jobs keyed by name, in pipeline order from ingestion to monitoring."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member)
    }


def _parse_ranges(text: str) -> Ranges:
    return {
        name: Between(**spec) if isinstance(spec, dict) else spec
        for name, spec in json.loads(text).items()
    }


def _argparse_options(type_hint: Any, default: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for a type hint. Learners, search ranges and bands are parsed from JSON."""
    if get_origin(type_hint) is UnionType:
        inner_options = _argparse_options(
            next(arg for arg in get_args(type_hint) if arg is not NoneType), default
        )
        return {
            **inner_options,
            "type": lambda text: (
                None if text == "none" else inner_options["type"](text)
            ),
        }
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if type_hint is Period:
        return {"type": Period.parse, "metavar": "START..END"}
    if type_hint == Ranges:
        return {
            "type": lambda text: {**default, **_parse_ranges(text)},
            "metavar": "JSON",
        }
    if dataclasses.is_dataclass(type_hint):
        return {
            "type": lambda text: dataclasses.replace(default, **json.loads(text)),
            "metavar": "JSON",
        }
    if get_origin(type_hint) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if get_origin(type_hint) is Sequence:
        return {"type": get_args(type_hint)[0], "nargs": "+"}
    return {"type": type_hint}


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_kwargs = {
        name: getattr(arguments, name) for name in arguments.job.__kwdefaults__ or {}
    }
    result_df = arguments.job(spark, arguments.data, **job_kwargs)
    if arguments.save and arguments.save.endswith(".csv"):
        write_csv(result_df, arguments.save)
    elif arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.show, truncate=False)


def _convert(spark: SparkSession, arguments: argparse.Namespace) -> None:
    applications_df = read_csv_applications(
        spark, arguments.source, quarantine=f"{arguments.folder}/quarantine"
    )
    applications_df.write.parquet(f"{arguments.folder}/applications.parquet")


def _verify(spark: SparkSession, arguments: argparse.Namespace) -> None:
    mismatched_df = ModelRegistry(spark, arguments.registry).altered_files(
        arguments.version
    )
    if count := mismatched_df.count():
        examples = ", ".join(row.file for row in mismatched_df.orderBy("file").take(5))
        raise DataError(
            f"{count} files of model {arguments.version} differ from their checksums, such as {examples}"
        )
    print(f"model {arguments.version} is intact")


def _review(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(
        json.dumps(
            get_queue_entry(spark.read.parquet(arguments.queue), arguments.index),
            indent=2,
            ensure_ascii=False,
        )
    )


def add_job_commands(
    add_parser: Callable[..., argparse.ArgumentParser], jobs: Mapping[str, Job]
) -> None:
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = add_parser(name, help=summary, description=description)
        subparser.set_defaults(run=_run_job, job=job)
        subparser.add_argument(
            "--data",
            default=".",
            help="folder of the input tables (default: the current one)",
        )
        subparser.add_argument(
            "--save",
            help="new folder for the result: CSV if its name ends in .csv, else Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print if it is not saved",
        )
        type_hints = get_type_hints(job)
        for param, default in (job.__kwdefaults__ or {}).items():
            flag = f"--{param.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_argparse_options(type_hints[param], default),
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="underwright", description="Credit-granting analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    add_job_commands(subparsers.add_parser, discover_jobs())

    convert_parser = subparsers.add_parser(
        "convert",
        help="Make a data folder of a CSV extract, setting unreadable rows aside.",
    )
    convert_parser.add_argument("source")
    convert_parser.add_argument("folder")
    convert_parser.set_defaults(run=_convert)

    verify_parser = subparsers.add_parser(
        "verify", help="Check a published model's files against their checksums."
    )
    verify_parser.add_argument("registry")
    verify_parser.add_argument("version")
    verify_parser.set_defaults(run=_verify)

    review_parser = subparsers.add_parser(
        "review", help="Print one entry of a queue written by reference_review_queue."
    )
    review_parser.add_argument("queue")
    review_parser.add_argument("index", type=int)
    review_parser.set_defaults(run=_review)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run a command. On invalid input or configuration, print a one-line error and return exit code 1."""
    arguments = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("underwright").setLevel(logging.INFO)
    try:
        arguments.run(SparkSession.getActiveSession() or start_session(), arguments)
    except ValueError as exc:
        print(f"underwright: {exc}", file=sys.stderr)
        return 1
    return 0
