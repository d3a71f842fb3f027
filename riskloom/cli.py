"""Command-line interface: ``python -m riskloom JOB --data FOLDER --output FOLDER``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from riskloom.catalogue import discover_jobs
from riskloom.scratch import discarding_scratch
from riskloom.session import build_session
from riskloom.sources.csv_files import MalformedRecordsError
from riskloom.sources.inputs import InputError
from riskloom.sources.outputs import OutputFolder

_COMMON_PARAMETERS = ("spark", "inputs", "output_dir")


def main(
    arguments: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run a job, write its result if an output directory is given, and show the first rows."""
    jobs = jobs or discover_jobs()
    options = _build_parser(jobs).parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )

    spark = build_session(options.master, dict(options.conf))
    job = jobs[options.job]
    with discarding_scratch(spark):
        try:
            result = job(
                spark,
                options.data or dict(options.input),
                **_build_job_arguments(job, options),
            )
        except (InputError, MalformedRecordsError) as error:
            raise SystemExit(f"riskloom: {error}") from error
        if options.output:
            result = OutputFolder(spark, options.output).write(
                f"results/{options.job}", result
            )
        result.show(truncate=40)


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description="Payment-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        kv_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--data", metavar="FOLDER", help="holds NAME.parquet or NAME.csv"
        )
        source.add_argument(
            "--input", metavar="NAME=PATH", help="one input's location", **kv_kwargs
        )
        command.add_argument(
            "--output", metavar="FOLDER", help="for tables, reports and models"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--conf", metavar="KEY=VALUE", help="a Spark setting", **kv_kwargs
        )
        command.add_argument(
            "--quiet", action="store_true", help="do not log the reports"
        )
        for parameter in _get_job_parameters(job):
            is_config = dataclasses.is_dataclass(parameter.default)
            defaults = (
                vars(parameter.default)
                if is_config
                else {parameter.name: parameter.default}
            )
            for setting, default in defaults.items():
                _add_job_option(command, setting, default)
    return parser


def _add_job_option(
    command: argparse.ArgumentParser, name: str, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        command.add_argument(flag, required=True)
    elif isinstance(default, bool):
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        arg_type = str if default is None else type(default)
        command.add_argument(
            flag, type=arg_type, default=default, help=f"default: {default}"
        )


def _build_job_arguments(
    job: Callable, options: argparse.Namespace
) -> dict[str, object]:
    arguments = {}
    if "output_dir" in inspect.signature(job).parameters:
        arguments["output_dir"] = options.output
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            settings = {
                name: getattr(options, name) for name in vars(parameter.default)
            }
            arguments[parameter.name] = dataclasses.replace(
                parameter.default, **settings
            )
        else:
            arguments[parameter.name] = getattr(options, parameter.name)
    return arguments


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return [
        parameter
        for name, parameter in parameters.items()
        if name not in _COMMON_PARAMETERS
    ]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' has no '='")
    return key, value
