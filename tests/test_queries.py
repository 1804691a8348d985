"""Test each named query against its reference SQL on sample, edge-case and empty tables."""

import pytest

from ledger_risk.plans.catalog import QUERIES
from ledger_risk.plans.sql import SqlCatalog
from tests.compare import assert_same_table, run_sql
from tests.sweep import DATASETS, run_selected_queries

CATALOG = SqlCatalog()


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    yield from run_selected_queries(request, spark, QUERIES, data_dirs)


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize("name", [name for name in QUERIES if name in CATALOG])
def test_query_matches_reference_sql(results, data_dirs, name, tables):
    expected = run_sql(CATALOG.statement(name), data_dirs[tables])
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in CATALOG])
def test_query_without_sql_returns_rows_unless_input_is_empty(results, name, tables):
    assert (results[name, tables].result().num_rows == 0) == (tables == "empty")
