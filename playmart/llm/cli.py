"""Apply a corpus operator to a folder of Parquet tables, and write its whole result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from playmart.llm import queries
from playmart.registry import discover_queries
from playmart.scratch import scratch_scope
from playmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="playmart.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not that of spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in discover_queries(queries).items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with scratch_scope(spark):
        args.query(spark, args.data).write.parquet(args.output)
