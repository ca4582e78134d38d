"""Run a corpus query: `python -m airtrace.llm NAME --data FOLDER [--output FOLDER]`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airtrace.llm import queries
from airtrace.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="airtrace.llm", description="Run a corpus query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="a folder of NAME.parquet tables"
            )
            subparser.add_argument(
                "--output", help="a new folder; without it, rows are shown"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(SparkSession.getActiveSession() or build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
