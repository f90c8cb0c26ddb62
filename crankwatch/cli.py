"""Command-line interface to list jobs, run a job or run the monitoring service."""

import argparse
import inspect
import types
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from crankwatch.periods import Period
from crankwatch.plans.exports import export_analytic_tables
from crankwatch.registry import Job, all_jobs
from crankwatch.session import build_session
from crankwatch.sources.inputs import LiveInputs
from crankwatch.streaming.service import ServiceConfig, run_service


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI, creating a Spark session if none is provided."""
    arguments = _parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in arguments.conf)
    arguments.action(spark or build_session("crankwatch", spark_conf), arguments)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        name: getattr(arguments, name) for name in _get_job_options(arguments.job)
    }
    config = ServiceConfig.load(arguments.config)
    workspace = config.workspace(spark, arguments.workspace)
    job_parameters = inspect.signature(arguments.job).parameters
    dependencies = {"workspace": workspace, "config": config}
    options |= {
        name: value for name, value in dependencies.items() if name in job_parameters
    }
    result = arguments.job(spark, LiveInputs(arguments.data, workspace), **options)
    if arguments.output:
        result.write.format(arguments.format).save(arguments.output)
    else:
        result.show(arguments.show, truncate=False)


def _serve(spark: SparkSession, arguments: argparse.Namespace) -> None:
    config = ServiceConfig.load(arguments.config)
    workspace = config.workspace(spark, arguments.workspace)
    run_service(
        arguments.data, workspace, config, arguments.batch_runs, arguments.clock_ms
    )


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    workspace = ServiceConfig.load(arguments.config).workspace(
        spark, arguments.workspace
    )
    export_analytic_tables(workspace, arguments.until_ms)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crankwatch", description=__doc__, allow_abbrev=False
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    run = commands.add_parser("run", help="run one job; 'run --help' lists them")
    jobs = run.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        text = inspect.getdoc(job)
        _add_job_arguments(
            jobs.add_parser(name, help=text.splitlines()[0], description=text), job
        )

    serve = commands.add_parser(
        "serve", help="run the status stream and the durations schedule"
    )
    serve.set_defaults(action=_serve)
    serve.add_argument("--data", required=True, help="folder of the input tables")
    serve.add_argument("--batch-runs", type=int, help="stop after this many batch runs")
    serve.add_argument(
        "--clock-ms", type=int, help="use this time instead of the wall clock"
    )

    export = commands.add_parser("export", help="publish the analytic tables' new rows")
    export.set_defaults(action=_export)
    export.add_argument(
        "--until-ms", type=int, required=True, help="export rows up to this time"
    )

    for command in (serve, export, *jobs.choices.values()):
        required = command in (serve, export)
        command.add_argument(
            "--workspace", required=required, help="folder of outputs and state"
        )
        command.add_argument(
            "--config", help="TOML file of topic names, intervals and stores"
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the common CLI options, plus one for each of the job's keyword arguments."""
    parser.set_defaults(action=_run_job, job=job)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", help="a new folder for the result, instead of showing it"
    )
    parser.add_argument("--format", default="parquet", help="format of --output")
    parser.add_argument("--show", type=int, default=20, help="number of rows to show")
    for name, parameter in _get_job_options(job).items():
        arg_type = parameter.annotation
        if isinstance(arg_type, types.UnionType):
            arg_type = typing.get_args(arg_type)[0]
        kwargs = (
            {"action": "store_true"}
            if arg_type is bool
            else {"type": _CONVERTERS.get(arg_type, arg_type)}
        )
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
        and name not in ("workspace", "config")
    }


def _parse_integers(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


def _parse_period(text: str) -> Period:
    return Period(*_parse_integers(text))


_CONVERTERS = {
    Period: _parse_period,
    date: date.fromisoformat,
    tuple[int, ...]: _parse_integers,
}
