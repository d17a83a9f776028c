"""Command-line entry point: ``python -m stationlake JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from stationlake import jobs
from stationlake.session import build_session

# Arguments shared by all subcommands, as opposed to job-specific options.
COMMON_ARGUMENTS = ("job", "data_dir", "output", "master")


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` kwargs. Collections accept multiple values."""
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation):
        return {**_argparse_kwargs(get_args(annotation)[0]), "nargs": "+"}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _add_subcommand(subparsers: Any, job: Callable) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    subparser.add_argument("data_dir", help="folder of the input tables")
    subparser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    subparser.add_argument("--master", help="Spark master, if not set by spark-submit")
    for param in inspect.signature(job).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                help="default: %(default)s",
                **_argparse_kwargs(param.annotation),
            )


def build_parser(catalogue: ModuleType = jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog=catalogue.__package__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in catalogue.__all__:
        _add_subcommand(subparsers, getattr(catalogue, name))
    return parser


def main(argv: Sequence[str] | None = None, catalogue: ModuleType = jobs) -> None:
    """Run one of the jobs exported by the ``catalogue`` module."""
    args = build_parser(catalogue).parse_args(argv)
    logging.basicConfig(
        stream=sys.stderr, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = {
        name: v for name, v in vars(args).items() if name not in COMMON_ARGUMENTS
    }
    spark = build_session(args.master)
    result_df = getattr(catalogue, args.job)(spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
