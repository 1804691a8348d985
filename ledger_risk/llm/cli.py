"""CLI for the corpus operators: run a named query over a directory of input tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.llm import queries
from ledger_risk.plans.catalog import collect_queries
from ledger_risk.session import build_session
from ledger_risk.sources.scratch import write_table

QUERIES = collect_queries(queries)


def main(
    argv: Sequence[str] | None = None,
    query: Callable[[SparkSession, str], DataFrame] | None = None,
) -> None:
    """Run `query`, or the query named by the first argument, and write it to <output>/result."""
    parser = argparse.ArgumentParser(
        formatter_class=argparse.RawDescriptionHelpFormatter
    )
    if query:
        parser.description = inspect.getdoc(query)
    else:
        parser.add_argument(
            "name", choices=QUERIES, metavar="name", help="a query from below"
        )
        parser.epilog = "\n".join(
            f"  {name:23}{func.__doc__}" for name, func in QUERIES.items()
        )
    parser.add_argument(
        "data", help="folder that holds the input tables as <table>.parquet"
    )
    parser.add_argument(
        "output", help="folder that gets the rows, as Parquet in <output>/result"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result = (query or QUERIES[args.name])(spark, args.data)
    write_table(result, f"{args.output}/result")
