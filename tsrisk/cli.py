"""Command-line interface: `tsrisk JOB --data-dir FOLDER [options]`. Options are derived from each job's signature."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from tsrisk import plans, streaming
from tsrisk.errors import JobRefused
from tsrisk.session import build_session

logger = logging.getLogger(__name__)

type Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in the `plans` and `streaming` packages."""
    modules = (
        info
        for package in (plans, streaming)
        for info in iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: job
        for module in modules
        for name, job in find_module_jobs(importlib.import_module(module.name)).items()
    }


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose required parameters are exactly `spark` and `data_dir`."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        if (
            function.__module__ == module.__name__
            and name[0] != "_"
            and required == ["spark", "data_dir"]
        ):
            jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    jobs = jobs or find_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options["job"]]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tsrisk").setLevel(logging.INFO)
    try:
        result_df = job(
            build_session(options["master"]),
            options["data_dir"],
            **_build_job_kwargs(job, options),
        )
        if options["result"]:
            result_df.write.parquet(options["result"])
            result_df = result_df.sparkSession.read.parquet(options["result"])
        result_df.show(options["show"], truncate=False)
    except JobRefused as exc:
        logger.error("%s", exc)
        return 1
    except KeyboardInterrupt:
        logger.info("Stopped.")
        return 130
    return 0


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    now = datetime.now(UTC)
    time_defaults = {
        "now": f"{now:%Y-%m-%d %H:%M:%S}",
        "run_date": f"{now:%Y-%m-%d}",
        "start": None,
        "end": None,
    }
    parser = argparse.ArgumentParser(
        prog="tsrisk", description="Temperature, demand and grid-strain risk jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="also store the result as a new Parquet table",
        )
        subparser.add_argument(
            "--show", type=int, default=5, metavar="ROWS", help="result rows to print"
        )
        for parameter in _get_optional_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                default = time_defaults.get(parameter.name, parameter.default)
                _add_option(subparser, parameter.name, parameter.annotation, default)
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    option_type = (typing.get_args(annotation) or [annotation])[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if option_type is bool
        else {"type": option_type}
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _build_job_kwargs(job: Job, options: dict) -> dict:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(parameter.annotation):
            return options[parameter.name]
        return parameter.annotation(
            *(options[field.name] for field in dataclasses.fields(parameter.annotation))
        )

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_optional_parameters(job)
    }


def _get_optional_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]
