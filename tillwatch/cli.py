"""CLI that exposes each function in ``commands`` as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.discovery import commands
from tillwatch.plans.nightly import RunFailedError
from tillwatch.quality.suites import QualityGateError
from tillwatch.session import build_session

log = logging.getLogger(__name__)

# Maximum rows shown when ``--output`` is not set. A footer indicates if rows were omitted.
MAX_DISPLAY_ROWS = 50

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "tillwatch", description="Payment-fraud data jobs on Spark."
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in commands().items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(name),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(run=command)
        signature = inspect.signature(command)
        _session, *parameters = signature.parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                **_build_argument_kwargs(parameter),
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", dest="rows_to", help="a new folder for all rows"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a quality gate or pipeline task failed."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("run")
    master = options.pop("master")
    output_path = options.pop("rows_to", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        result = command(
            build_session(f"tillwatch {command.__name__}", master), **options
        )
    except (QualityGateError, RunFailedError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(result)
    return 0


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if arg_type is bool:
        return {"action": "store_true"}
    kwargs = {
        "required": parameter.default is parameter.empty,
        "default": parameter.default,
    }
    if parameter.default not in (parameter.empty, None):
        kwargs["help"] = "default: %(default)s"
    if get_origin(arg_type) is Sequence:
        arg_type, kwargs["nargs"] = get_args(arg_type)[0], "+"
    return kwargs | {"type": _PARSERS.get(arg_type, arg_type)}
