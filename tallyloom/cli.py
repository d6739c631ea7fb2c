"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tallyloom.plans import (
    datasets,
    direction,
    graph,
    ledger,
    market,
    price_study,
    prices,
    search,
    spam,
    spam_quality,
    spam_studies,
    text,
    text_study,
)
from tallyloom.session import build_session
from tallyloom.sources.inputs import Inputs
from tallyloom.sources.tables import write_table
from tallyloom.streaming import backfill

_MODULES = (
    text,
    search,
    text_study,
    graph,
    spam,
    spam_quality,
    spam_studies,
    ledger,
    prices,
    market,
    datasets,
    direction,
    price_study,
    backfill,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}


def _parse_name_value(argument: str) -> tuple[str, str]:
    name, _, value = argument.partition("=")
    if not (name and value):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {argument!r}")
    return name, value


def _add_input_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "inputs", "Raw files take the place of the matching table."
    )
    group.add_argument(
        "--tables", metavar="DIR", help="folder of <name>.parquet tables"
    )
    for name in ("corpus", "adjacency", "blocks", "prices", "judgments"):
        group.add_argument(f"--{name}", metavar="PATH")
    for name in ("instances", "models"):
        group.add_argument(
            f"--{name}", metavar="NAME=PATH", nargs="+", type=_parse_name_value
        )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    elif get_origin(param_type) is Mapping:
        kwargs = {"type": _parse_name_value, "nargs": "+", "metavar": "NAME=PATH"}
    else:
        kwargs = {"type": param_type}
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **kwargs)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **kwargs)
    else:
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tallyloom")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, first_param, *options = inspect.signature(job).parameters.values()
        if first_param.name == "source":
            _add_input_arguments(subparser)
        else:
            _add_option(subparser, first_param)
        for option in options:
            _add_option(subparser, option)
        subparser.add_argument(
            "--save", metavar="DIR", help="also store the result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            action="append",
            type=_parse_name_value,
            help="Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    n_rows = options.pop("show")
    if "tables" in options:
        paths = {
            field.name: options.pop(field.name) for field in dataclasses.fields(Inputs)
        }
        path_maps = {
            name: dict(pairs)
            for name, pairs in paths.items()
            if isinstance(pairs, list)
        }
        options["source"] = Inputs(**paths | path_maps)
    spark = build_session(settings=dict(options.pop("conf") or []))
    result = job(spark, **options)
    if output_path:
        result = write_table(result, output_path)
    result.show(n_rows, truncate=60)
