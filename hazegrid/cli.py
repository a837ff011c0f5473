"""Command-line interface: `python -m hazegrid JOB ...` runs any job in `hazegrid.plans`.

CLI arguments are generated from each job's signature, so the two stay in sync. The exit status is 1 if the job fails.
"""

import argparse
import dataclasses
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from hazegrid.plans import (
    alignment,
    catchments,
    city_audit,
    deliveries,
    feeds,
    geometry,
    ground,
    incremental,
    ingestion,
    maps,
    modelling,
    named_files,
    national,
    network_audit,
    packages,
    regridding,
    resampling,
)
from hazegrid.session import build_session
from hazegrid.settings import Box, Settings
from hazegrid.sources.packages import DEFAULT_LAYOUT

log = logging.getLogger(__name__)

_JOB_MODULES = (
    ingestion,
    alignment,
    city_audit,
    packages,
    named_files,
    national,
    deliveries,
    ground,
    geometry,
    resampling,
    regridding,
    catchments,
    maps,
    network_audit,
    modelling,
    incremental,
    feeds,
)
_FILE_NAMES = [
    field.name for field in dataclasses.fields(DEFAULT_LAYOUT) if field.type is str
]


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions in the job modules whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "settings":
        for name, default in dataclasses.asdict(parameter.default).items():
            parser.add_argument(
                _option_flag(name),
                default=default,
                help=f"default: {default}",
                **_shape(default),
            )
    elif parameter.name == "layout":
        for name in _FILE_NAMES:
            default = getattr(DEFAULT_LAYOUT, name)
            parser.add_argument(
                _option_flag(f"{name}_name"),
                default=default,
                metavar="NAME",
                help=f"default: {default}",
            )
    elif parameter.annotation is bool:
        parser.add_argument(_option_flag(parameter.name), action="store_true")
    else:
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        converter = (
            datetime.date.fromisoformat if arg_type is datetime.date else arg_type
        )
        if parameter.default is parameter.empty:
            is_list = typing.get_origin(parameter.annotation) is list
            parser.add_argument(
                parameter.name, type=converter, nargs="+" if is_list else None
            )
        else:
            parser.add_argument(
                _option_flag(parameter.name), type=converter, default=parameter.default
            )


def _shape(default: object) -> dict:
    """Infer the `add_argument` keyword arguments for a setting from its default value."""
    if isinstance(default, bool):
        return {"action": "store_true"}
    if default == ():
        return {"nargs": "+", "metavar": "TEXT"}
    if isinstance(default, tuple):
        return {"nargs": len(default), "type": float, "metavar": "N"}
    return {
        "type": type(default),
        "metavar": "PATH" if isinstance(default, str) else "N",
    }


def _option_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _resolve_argument(name: str, parsed_args: dict) -> object:
    if name == "settings":
        values = {
            field.name: parsed_args[field.name]
            for field in dataclasses.fields(Settings)
        }
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
        return Settings(**{**values, "valid_box": Box(*values["valid_box"])})
    if name == "layout":
        return dataclasses.replace(
            DEFAULT_LAYOUT,
            **{name: parsed_args[f"{name}_name"] for name in _FILE_NAMES},
        )
    return parsed_args[name]


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazegrid", description="Validate, align and audit PM2.5 monitoring data."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save-to",
            metavar="PATH",
            help="write the returned table here instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parsed_args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hazegrid").setLevel(logging.INFO)
    job = discover_jobs()[parsed_args["job"]]
    try:
        kwargs = {
            param.name: _resolve_argument(param.name, parsed_args)
            for param in _get_job_parameters(job)
        }
        result = job(build_session(f"hazegrid {parsed_args['job']}"), **kwargs)
        if result is not None and parsed_args["save_to"]:
            result.write.parquet(parsed_args["save_to"])
        elif result is not None:
            result.show()
    except Exception:
        log.exception("The job %s failed.", parsed_args["job"])
        return 1
    return 0
