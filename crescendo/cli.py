"""Run any job from the command line: ``python -m crescendo <job> --data-dir <folder> [options]``.

Options are generated from each job's function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from crescendo import plans, streaming
from crescendo.operators.features import ColumnCount
from crescendo.session import build_session
from crescendo.sources.sinks import write_parquet

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions with the signature ``(spark, data_dir, ...) -> DataFrame``, keyed by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
        and get_type_hints(member)["return"] is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="crescendo",
        description="Artist panels, growth features and models on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.split("\n")[0].replace("%", "%%"), description=doc
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the job's result table here as Parquet",
        )
        subparser.add_argument(
            "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of its result."""
    parsed_args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crescendo").setLevel(parsed_args["log_level"])
    job = discover_jobs()[parsed_args["job"]]
    job_kwargs = _build_call_kwargs(job, parsed_args)
    result = job(build_session(), **job_kwargs)
    (
        write_parquet(result, parsed_args["save_result"])
        if parsed_args["save_result"]
        else result
    ).show(truncate=False)


def _get_parameters(target: Callable) -> list[tuple[str, Any, Any]]:
    type_hints = get_type_hints(target)
    parameters = inspect.signature(target).parameters
    return [
        (name, type_hints[name], parameter.default)
        for name, parameter in parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, type_hint, default in _get_parameters(target):
        flag = "--" + name.replace("_", "-")
        if dataclasses.is_dataclass(type_hint):
            _add_options(parser, type_hint)
        elif type_hint is bool:
            parser.add_argument(flag, action="store_true")
        elif (type_kwargs := _get_argparse_kwargs(type_hint)) is not None:
            default_kwargs = (
                {"required": True}
                if default is inspect.Parameter.empty
                else {"default": default, "help": "default: %(default)s"}
            )
            parser.add_argument(flag, **type_kwargs, **default_kwargs)


def _get_argparse_kwargs(type_hint: Any) -> dict[str, Any] | None:
    """Return ``add_argument`` kwargs for a scalar, optional or sequence type, or None if the CLI cannot parse it."""
    if type_hint == ColumnCount:
        return {"type": _count_or_all}
    base_type = (
        get_args(type_hint)[0] if get_origin(type_hint) is UnionType else type_hint
    )
    if get_origin(base_type) in (tuple, Sequence):
        return {"type": get_args(base_type)[0], "nargs": "+"}
    return {"type": base_type} if base_type in (str, int, float) else None


def _count_or_all(text: str) -> ColumnCount:
    return text if text == "all" else int(text)


def _build_call_kwargs(target: Callable, parsed_args: dict[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for name, type_hint, _ in _get_parameters(target):
        if dataclasses.is_dataclass(type_hint):
            kwargs[name] = type_hint(**_build_call_kwargs(type_hint, parsed_args))
        elif name in parsed_args:
            kwargs[name] = (
                tuple(parsed_args[name])
                if isinstance(parsed_args[name], list)
                else parsed_args[name]
            )
    return kwargs
