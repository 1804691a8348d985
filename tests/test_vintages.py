"""Test loan vintage results on edge cases and the shuffles in the physical plan."""

import re
from datetime import date

import pytest

from ledger_risk.functions.times import DAY
from ledger_risk.scoring.vintages import loan_vintages
from ledger_risk.session import temporary_settings
from tests.builders import NEW_YEAR_EPOCH, event, make_events_df, collect_sorted_rows


@pytest.fixture(scope="module")
def vintages(spark):
    valid_events = [
        event("a", NEW_YEAR_EPOCH, "borrow", 5),
        event("a", NEW_YEAR_EPOCH + DAY, "borrow", 5),
        event("a", NEW_YEAR_EPOCH + 7 * DAY, "repay", 6),
        event("", NEW_YEAR_EPOCH, "borrow"),
        event("", NEW_YEAR_EPOCH + 7 * DAY + 1, "liquidationcall"),
        event("too young", NEW_YEAR_EPOCH + 30 * DAY, "borrow"),
    ]
    invalid_events = [
        event(None, action="borrow"),
        event("a", None, "borrow"),
        event("a", action="borrow", asset=None),
        event("a", action="borrow", amount=None),
        event("a", action=None),
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield loan_vintages(make_events_df(spark, valid_events * 2 + invalid_events))


def test_loan_is_counted_once_per_observed_age(vintages):
    assert collect_sorted_rows(vintages) == [
        (date(2024, 1, 1), 0, 7, 3, 1, 0, 2, 2 / 3),
        (date(2024, 1, 1), 0, 30, 2, 1, 1, 0, 0),
    ]


def test_counts_are_exploded_by_age_after_last_wallet_shuffle(vintages):
    plan = vintages._jdf.queryExecution().executedPlan().toString()
    wallet_shuffle_keys = re.findall(r"Exchange hashpartitioning\((wallet#.*?)\)", plan)
    assert len(wallet_shuffle_keys) == 2
    assert not [keys for keys in wallet_shuffle_keys if "age_days" in keys]
    assert "ShuffledHashJoin [wallet#" in plan
