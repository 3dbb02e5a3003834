"""Command-line interface. Run ``python -m skytally --help`` for usage."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from skytally.jobs import Job, discover_jobs, get_job_summary
from skytally.session import build_session
from skytally.sources.schemas import SNAPSHOT_TABLES
from skytally.sources.tables import Catalog, Folder, Source, Tables
from skytally.statements import get_job_sql
from skytally.warehouse.snapshot import working_copy

FILE_FORMATS = ("parquet", "orc", "csv", "json")


class UsageError(ValueError):
    """Raised for an unknown job, unknown parameter or invalid value on the command line."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))


def get_job_parameters(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def parse_settings(job: Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into job keyword arguments, inferring types from defaults."""
    defaults = get_job_parameters(job)
    kwargs = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in defaults:
            valid_names = ", ".join(defaults) or "none"
            raise UsageError(
                f"{job.__name__} has no parameter {name!r}; it has: {valid_names}"
            )
        default = defaults[name]
        is_text = isinstance(default, (str, timedelta)) or (
            default is None and text[:1] != "["
        )
        try:
            kwargs[name] = _cast_to_default_type(
                default, text if is_text else json.loads(text)
            )
        except (AttributeError, TypeError, ValueError) as error:
            raise UsageError(f"cannot use {text!r} for {name}: {error}") from error
    return kwargs


def _cast_to_default_type(default: object, value: object) -> object:
    if isinstance(default, timedelta):
        if not any(char.isalpha() for char in str(value)):
            raise ValueError("a duration needs a unit, as in 45min or 6h")
        return pd.Timedelta(value).to_pytimedelta()
    if dataclasses.is_dataclass(default):
        overrides = {
            name: _cast_to_default_type(getattr(default, name), field_value)
            for name, field_value in value.items()
        }
        return dataclasses.replace(default, **overrides)
    if isinstance(default, tuple) and not isinstance(value, list):
        raise ValueError("a JSON list is needed")
    return value


def _list(_arguments: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30} {get_job_summary(job)}")


def _describe(arguments: argparse.Namespace) -> None:
    job = _get_job(arguments.job)
    print(inspect.getdoc(job), end="\n\n")
    for name, default in get_job_parameters(job).items():
        print(f"  {name} = {default!r}")
    if statement := get_job_sql(job):
        print(f"\nWith these defaults, in DuckDB's SQL:\n\n{statement}")


def _run(arguments: argparse.Namespace) -> None:
    job = _get_job(arguments.job)
    settings = parse_settings(job, arguments.set)
    spark = build_session(arguments.local)
    _output_result(job(spark, _source(spark, arguments), **settings), arguments)


def _sql(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.local)
    Tables(spark, _source(spark, arguments)).register_views(*arguments.tables)
    _output_result(spark.sql(arguments.statement), arguments)


def _get_job(name: str) -> Job:
    jobs = discover_jobs()
    if name not in jobs:
        raise UsageError(f"there is no job {name!r}; the command 'list' shows them all")
    return jobs[name]


def _source(spark: SparkSession, arguments: argparse.Namespace) -> Source:
    if arguments.source_kind == "catalog":
        return Catalog(arguments.source)
    if arguments.source_kind == "working-copy":
        return working_copy(spark, arguments.source)
    options = dict(option.partition("=")[::2] for option in arguments.read_option)
    return Folder(arguments.source, arguments.source_kind, options)


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.explain:
        result.explain("formatted")
    elif arguments.output:
        writer = result.write.format(arguments.output_format)
        writer.options(header=True, escape='"').save(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "skytally", description="Airline analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    describe_parser = subparsers.add_parser(
        "describe", help="show a job's purpose, parameters and SQL"
    )
    describe_parser.add_argument("job")
    describe_parser.set_defaults(command=_describe)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job: text, a duration such as 45min, or JSON",
    )
    run_parser.set_defaults(command=_run)

    sql_parser = subparsers.add_parser(
        "sql", help="run a Spark SQL statement over the tables"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--tables", nargs="+", default=SNAPSHOT_TABLES, help="the tables it needs"
    )
    sql_parser.set_defaults(command=_sql)

    for subparser in (run_parser, sql_parser):
        _add_io_arguments(subparser)
    return parser


def _add_io_arguments(parser: argparse.ArgumentParser) -> None:
    source_kinds = (*FILE_FORMATS, "catalog", "working-copy")
    parser.add_argument("source", help="the folder or database that holds the tables")
    parser.add_argument("--source-kind", choices=source_kinds, default="parquet")
    parser.add_argument(
        "--read-option", action="append", default=[], metavar="NAME=VALUE"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    parser.add_argument("--output-format", choices=FILE_FORMATS, default="parquet")
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument(
        "--explain", action="store_true", help="show the result's plan instead"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
