"""Command-line interface: ``python -m reachmart <job> <source> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachmart.analytics.holdouts import HOLDOUTS_TABLE
from reachmart.jobs import JOBS
from reachmart.plans.refresh import MART_FEEDS
from reachmart.session import build_session
from reachmart.sources.feeds import ALL_FEEDS, get_table_location
from reachmart.sources.warehouse import (
    LOCAL,
    NAMESPACE_PREFIXES,
    Warehouse,
    open_environment,
    list_superseded_folders,
)
from reachmart.streaming.runner import StreamConfig

PREVIEW_ROWS = 50

# Each subcommand exposes only the options that match its job's parameter names.
_OPTIONS = {
    "environment": {
        "choices": list(NAMESPACE_PREFIXES),
        "help": f"where to write (default: {LOCAL})",
    },
    "raw": {"help": "the namespace for the landed feeds (default: the environment's)"},
    "processed": {"help": "the namespace for the mart (default: the environment's)"},
    "marts": {
        "nargs": "+",
        "choices": list(MART_FEEDS),
        "help": "the marts to build (default: both)",
    },
    "run_id": {
        "help": "the name under which the run's metrics are kept (default: today)"
    },
    "runs": {
        "nargs": "+",
        "metavar": "SUNDAY",
        "help": "the runs to rebuild, as ISO dates (default: all)",
    },
    "last_refresh": {
        "type": datetime.fromisoformat,
        "help": "the UTC moment to start the rehearsal from",
    },
    "cutoff": {"type": int, "help": "the epoch second before which the model learns"},
    "share": {"type": float, "help": "the share of users to keep"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="reachmart", description="Engagement analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    superseded_parser = subparsers.add_parser(
        "superseded", help="List the folders that no table of an environment uses."
    )
    superseded_parser.add_argument(
        "warehouse", help="the folder that holds the environments"
    )
    superseded_parser.add_argument(
        "--environment", default=LOCAL, choices=list(NAMESPACE_PREFIXES)
    )
    return parser


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    if "source" in parameters:
        subparser.add_argument(
            "source", help="a folder of <feed>.parquet, or catalog:<database>"
        )
        for feed in ALL_FEEDS:
            help_text = "this feed's own Parquet location or catalog:<table> (default: in the source)"
            subparser.add_argument(
                f"--{feed.name.replace('_', '-')}", metavar="LOCATION", help=help_text
            )
    subparser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: print its first rows)",
    )
    for name, settings in _OPTIONS.items():
        if name in parameters:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **settings
            )
    if "warehouse" in parameters:
        subparser.add_argument(
            "--warehouse", required=True, help="the folder that holds the environments"
        )
        subparser.add_argument(
            "--catalog",
            help="a catalog in which to list the tables too, such as spark_catalog",
        )
    if "pace" in parameters:
        subparser.add_argument(
            "--every",
            help="keep running, such as every '10 minutes' (default: catch up and end)",
        )
        subparser.add_argument(
            "--generation",
            default=StreamConfig.generation,
            help="a new name starts the stream afresh",
        )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        name: value
        for name, value in vars(arguments).items()
        if name in ("source", *_OPTIONS)
    }
    if location_overrides := {
        feed.name: location
        for feed in ALL_FEEDS
        if (location := getattr(arguments, feed.name, None))
    }:
        table_names = (*(feed.name for feed in ALL_FEEDS), HOLDOUTS_TABLE)
        options["source"] = {
            name: get_table_location(arguments.source, name) for name in table_names
        } | location_overrides
    if "warehouse" in arguments:
        options["warehouse"] = Warehouse(arguments.warehouse, arguments.catalog)
    if "every" in arguments:
        options["pace"] = StreamConfig(
            interval=arguments.every, generation=arguments.generation
        )
    result = JOBS[arguments.command](spark, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(PREVIEW_ROWS, truncate=60)


def _list_superseded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    environment = open_environment(
        spark, arguments.environment, Warehouse(arguments.warehouse)
    )
    for folder in list_superseded_folders(environment.stores()):
        print(folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command, reusing the active Spark session if there is one."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reachmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"reachmart {arguments.command}"
    )
    handler = _list_superseded if arguments.command == "superseded" else _run_job
    handler(spark, arguments)
