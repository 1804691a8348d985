"""Test the physical plans of queries that read the large tables."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from ledger_risk.plans.catalog import QUERIES

SLOW_OPERATORS = (
    "EvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
)


def get_query_plan(spark, data_dir, name):
    with redirect_stdout(StringIO()) as output:
        QUERIES[name](spark, data_dir).explain("formatted")
    return output.getvalue()


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_ledger", 0),
        ("ledger_file_scan", 0),
        ("response_triage", 0),
        ("dedupe_transactions", 1),
        ("dedupe_loss_audit", 1),
        ("approx_busiest_wallets", 1),
        ("action_summary", 2),
        ("wallet_features", 2),
    ],
)
def test_query_has_single_scan_and_expected_shuffle_count(
    spark, data_dir, name, shuffles
):
    plan = get_query_plan(spark, data_dir, name)
    operators = extract_operators(plan)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


def test_wallet_features_prune_columns_and_aggregate_before_shuffle(spark, data_dir):
    plan = get_query_plan(spark, data_dir, "wallet_features")
    fields = re.findall(
        r"(\w+):(?:string|bigint)", re.search("ReadSchema: (.*)", plan)[1]
    )
    assert fields == ["user_wallet", "epoch_seconds", "action", "amount"]
    assert "PushedFilters: [IsNotNull(user_wallet)]" in plan
    operators = extract_operators(plan)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_response_records_are_parsed_once(spark, data_dir):
    assert (
        get_query_plan(spark, data_dir, "dedupe_transactions").count(
            "StructField(functionName"
        )
        == 1
    )


def test_unlisted_wallets_are_filtered_before_shuffle(spark, data_dir):
    operators = extract_operators(
        get_query_plan(spark, data_dir, "feed_wallet_features")
    )
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")


def test_chained_running_totals_shuffle_once(spark, data_dir):
    assert (
        extract_operators(get_query_plan(spark, data_dir, "running_debt")).count(
            "Exchange"
        )
        == 1
    )
