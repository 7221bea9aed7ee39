"""Command-line interface: ``tillbook <area> <job> --input FOLDER [--output FOLDER] [options]``.

Each job is a subcommand whose options are generated from its signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.constraints import Rules, TableRules
from tillbook.plans.bank import analytics as bank_analytics
from tillbook.plans.bank import backups, balances, database, ledger
from tillbook.plans.bank import reports as bank_reports
from tillbook.plans.bank import upkeep as bank_upkeep
from tillbook.plans.quality import checks
from tillbook.plans.shop import analytics as shop_analytics
from tillbook.plans.shop import reports as shop_reports
from tillbook.plans.shop import upkeep as shop_upkeep
from tillbook.session import build_session
from tillbook.sources import Folders, Release, Tables
from tillbook.streaming import archive
from tillbook.streaming import bank as bank_streams
from tillbook.streaming import shop as shop_streams
from tillbook.streaming.inbox import await_queries

Areas = Mapping[str, Sequence[ModuleType]]

AREAS = {
    "bank": (
        bank_reports,
        balances,
        bank_analytics,
        ledger,
        bank_upkeep,
        backups,
        database,
    ),
    "shop": (shop_reports, shop_analytics, shop_upkeep),
    "quality": (checks,),
    "stream": (bank_streams, shop_streams, archive),
}


def read_rules(path: str) -> Rules:
    """Read constraints from a JSON file that maps table names to the fields of ``TableRules``."""
    rules_by_table = json.loads(Path(path).read_text(encoding="utf-8"))
    return {name: TableRules(**rules) for name, rules in rules_by_table.items()}


_FLAG_OVERRIDES = {"data_dir": "--input", "out_dir": "--output"}
_ARGPARSE_OPTIONS_BY_TYPE = {
    Folders: {
        "action": "append",
        "help": "repeatable; the first that has a table supplies it",
    },
    Rules: {
        "type": read_rules,
        "help": "JSON file to use in place of the built-in rules",
    },
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    Decimal: {"type": Decimal},
    float: {"type": float},
    int: {"type": int},
    int | None: {"type": int},
    list[str]: {"nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    str: {},
    str | None: {},
}


def discover_jobs(area: str, areas: Areas = AREAS) -> dict[str, Callable]:
    """Return an area's jobs (public functions with a ``spark`` parameter) by command name."""
    return {
        name.replace("_", "-"): job
        for module in areas[area]
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(job).parameters
    }


def build_parser(areas: Areas = AREAS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tillbook", description="Run a job on Spark.")
    area_parsers = parser.add_subparsers(required=True)
    for area in areas:
        job_parsers = area_parsers.add_parser(area).add_subparsers(
            required=True, metavar="job"
        )
        for name, job in discover_jobs(area, areas).items():
            doc = inspect.getdoc(job).replace("``", "")
            job_parser = job_parsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            _add_options(job_parser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then show or publish its result, or await its streaming queries."""
    parameters = inspect.signature(args.job).parameters
    result = args.job(spark, **{k: v for k, v in vars(args).items() if k in parameters})
    if not isinstance(result, DataFrame):
        await_queries(result)
        return
    if "out_dir" not in parameters and args.out_dir:
        release = Release(Tables(spark, []), args.out_dir)
        release.replace(args.job.__name__, result)
        release.commit()
    elif args.show:
        result.show(args.show)


def main(argv: Sequence[str] | None = None, areas: Areas = AREAS) -> None:
    """Parse the command line and run the job in the active SparkSession, creating one if needed."""
    args = build_parser(areas).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    run(SparkSession.getActiveSession() or build_session(args.job.__name__), args)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if parameter.annotation in (SparkSession, DataFrame | None):
            continue
        flag = _FLAG_OVERRIDES.get(name, f"--{name.replace('_', '-')}")
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        elif parameter.default is None or parameter.default is False:
            kwargs = {}
        else:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if name.endswith("_dir"):
            kwargs["metavar"] = "FOLDER"
        parser.add_argument(
            flag, dest=name, **kwargs | _ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation]
        )
    if "out_dir" not in parameters:
        help_text = "publish the result here instead of printing it"
        parser.add_argument(
            "--output", dest="out_dir", metavar="FOLDER", help=help_text
        )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.set_defaults(job=job)
