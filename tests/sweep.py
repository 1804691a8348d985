"""Helpers for testing queries end to end on multiple datasets."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

DATASETS = ("sample", "odd", "empty")


def run_selected_queries(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    queries: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    data_dirs: Mapping[str, str],
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the query for each selected test in a module, keyed by its `name` and `tables` params.

    Query planning dominates the runtime of small queries, so they run concurrently.
    """

    def run_query(query_name: str, dataset: str):
        return queries[query_name](spark, data_dirs[dataset]).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    executor = ThreadPoolExecutor(4)
    yield {case: executor.submit(run_query, *case) for case in cases}
    executor.shutdown(cancel_futures=True)
