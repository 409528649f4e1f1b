"""Command-line interface: ``python -m reachmart.llm <report> <corpus> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reachmart.llm.reports import REPORTS
from reachmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        prog="reachmart.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        description = inspect.getdoc(report)
        subparser = subparsers.add_parser(
            report.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "corpus",
            help="the folder that holds documents.parquet and the other tables",
        )
        subparser.add_argument("output", help="a new folder for the report as Parquet")
        subparser.set_defaults(report=report)
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"reachmart {arguments.report.__name__}"
    )
    arguments.report(spark, arguments.corpus).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
