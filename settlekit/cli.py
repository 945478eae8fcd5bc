"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from settlekit.domain import DEFAULT_MATCH_RULE, MatchRule
from settlekit.errors import SettlekitError
from settlekit.plans import (
    compliance,
    finance,
    ledger,
    loads,
    operations,
    predictions,
    publishing,
    quality,
    reconciliation,
    streams,
    warehouse,
)
from settlekit.session import build_session

JOB_MODULES = (
    reconciliation,
    ledger,
    loads,
    warehouse,
    publishing,
    quality,
    operations,
    finance,
    compliance,
    predictions,
    streams,
)

# Option value parsers by parameter type. Parameters of other types keep their defaults.
READERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `JOB_MODULES` that take a session and return a DataFrame."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if type(None) in typing.get_args(param_type):
        param_type = typing.get_args(param_type)[0]
    if param_type is MatchRule:
        parser.add_argument(
            "--window-days", type=int, default=DEFAULT_MATCH_RULE.window_days
        )
        parser.add_argument(
            "--tolerance", type=Decimal, default=DEFAULT_MATCH_RULE.tolerance
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in READERS and parameter.default is parameter.empty:
        parser.add_argument(flag, type=READERS[param_type], required=True)
    elif param_type in READERS:
        parser.add_argument(flag, type=READERS[param_type], default=parameter.default)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="settlekit", description="Run a reconciliation job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    save_path = options.pop("save")
    num_rows = options.pop("show")
    if "tolerance" in options:
        options["rule"] = MatchRule(
            options.pop("window_days"), options.pop("tolerance")
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("settlekit").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except SettlekitError as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=40)
    return 0
