"""Command-line interface for the built-in queries and warehouse maintenance.

Each command's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, NamedTuple, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from shipgauge import plans
from shipgauge.functions.times import as_utc, utc_now
from shipgauge.jobs import landing, upkeep
from shipgauge.session import build_session
from shipgauge.sources.swaps import UnfinishedWrite

_OTHER_COMMANDS = (
    upkeep.copy_history,
    upkeep.init,
    upkeep.import_rows,
    upkeep.rebuild,
    upkeep.compact,
    upkeep.reports,
    upkeep.sql,
    landing.landed_page_coverage,
)

# The Python defaults for these parameters are meant for trial runs. In the CLI, the time
# parameters default to the current time and the others are required.
_TIME_PARAMETERS = ("as_of", "run_at")
_ALWAYS_REQUIRED = ("warehouse_dir", "output_dir", "score_from")

_PARSERS: dict[type, Callable[[str], Any]] = {
    date: date.fromisoformat,
    datetime: lambda text: as_utc(datetime.fromisoformat(text)),
}


class _Parameter(NamedTuple):
    name: str
    kind: Any
    nullable: bool
    default: Any


def _get_help_text(target: Callable[..., Any]) -> str:
    return inspect.getdoc(target).replace("``", "")


def _get_parameters(target: Callable[..., Any]) -> list[_Parameter]:
    """Return the parameters of a function or dataclass, excluding the SparkSession."""
    hints, parameters = get_type_hints(target), []
    for name, parameter in inspect.signature(target).parameters.items():
        param_types = (
            get_args(hints[name])
            if isinstance(hints[name], UnionType)
            else (hints[name],)
        )
        if param_types[0] is not SparkSession:
            parameters.append(
                _Parameter(
                    name, param_types[0], NoneType in param_types, parameter.default
                )
            )
    return parameters


def _from_environment(text: str) -> dict[str, str]:
    """Resolve ``name=VARIABLE,...`` from the environment to keep credentials off the command line."""
    env_vars = dict(pair.split("=") for pair in text.split(","))
    if missing_vars := [
        env_var for env_var in env_vars.values() if env_var not in os.environ
    ]:
        raise argparse.ArgumentTypeError(
            f"not set in the environment: {', '.join(missing_vars)}"
        )
    return {name: os.environ[env_var] for name, env_var in env_vars.items()}


def _get_argparse_kwargs(parameter: _Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for parsing the parameter's value."""
    param_type = get_origin(parameter.kind) or parameter.kind
    if param_type is bool:
        return {"action": "store_true"}
    if param_type is Sequence:
        return {"nargs": "+", "metavar": "NAME"}
    if param_type is Mapping:
        return {"type": _from_environment, "metavar": "NAME=VARIABLE,..."}

    def value(text: str) -> Any:
        return (
            None
            if parameter.nullable and text == "none"
            else _PARSERS.get(param_type, param_type)(text)
        )

    return {"type": value, "metavar": param_type.__name__.upper()}


def _add_options(parser: Any, parameters: Sequence[_Parameter]) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for parameter in parameters:
        name, default = parameter.name, parameter.default
        if is_dataclass(parameter.kind):
            group = parser.add_argument_group(name, _get_help_text(parameter.kind))
            _add_options(group, _get_parameters(parameter.kind))
            continue
        if name in _TIME_PARAMETERS:
            option_kwargs = {"default": utc_now(), "help": "default: now"}
        elif name in _ALWAYS_REQUIRED or default is inspect.Parameter.empty:
            option_kwargs = {"required": True}
        else:
            help_text = (
                f"default: {default}"
                if default and isinstance(default, str | int)
                else None
            )
            option_kwargs = {"default": argparse.SUPPRESS, "help": help_text}
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            **option_kwargs,
            **_get_argparse_kwargs(parameter),
        )


def _build_call_arguments(
    target: Callable[..., Any], parsed_args: Mapping[str, Any]
) -> dict[str, Any]:
    kwargs = {}
    for name, param_type, *_ in _get_parameters(target):
        if is_dataclass(param_type):
            kwargs[name] = param_type(**_build_call_arguments(param_type, parsed_args))
        elif name in parsed_args:
            kwargs[name] = parsed_args[name]
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shipgauge", description="Software-delivery analytics."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for function in (*_OTHER_COMMANDS, *plans.get_all_queries().values()):
        help_text = _get_help_text(function)
        subparser = subparsers.add_parser(
            function.__name__, help=help_text.splitlines()[0], description=help_text
        )
        subparser.set_defaults(function=function)
        path_param, *option_params = _get_parameters(function)
        subparser.add_argument(path_param.name)
        _add_options(subparser, option_params)
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--rows", metavar="INT", type=int, default=20, help="rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and show or save its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shipgauge").setLevel(logging.INFO)
    try:
        kwargs = _build_call_arguments(args.function, vars(args))
        result = args.function(spark or build_session(), **kwargs)
    except (ValueError, FileNotFoundError, FileExistsError, UnfinishedWrite) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=False)
