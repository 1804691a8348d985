"""Feed rule audits: calls misclassified by keyword rules and transfers lost to deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lower,
    max_by,
    struct,
    when,
)

from ledger_risk.feeds.records import FETCH_ORDER, TRANSACTION_KEY, dedupe_transactions
from ledger_risk.functions import transactions as tx
from ledger_risk.rules import CORRECTED_RULES, DEFAULT_RULES


def function_rule_audit(valid_records: DataFrame) -> DataFrame:
    """Return each called function's usage counts and its default and corrected action labels."""
    # Calls always take priority in deduplication, so transfers can be filtered out first.
    calls = dedupe_transactions(valid_records.filter(tx.is_call()), "function_name")
    usage = calls.groupBy(lower("function_name").alias("function_name")).agg(
        count("*").alias("calls"), count_distinct("wallet").alias("wallets")
    )
    default_action = tx.call_action(col("function_name"), DEFAULT_RULES)
    corrected_action = tx.call_action(col("function_name"), CORRECTED_RULES)
    finding = (
        when(default_action == tx.UNMATCHED_CALL, "unmatched")
        .when(default_action != corrected_action, "differs")
        .otherwise("agrees")
    )
    return usage.withColumns(
        {
            "default_action": default_action,
            "corrected_action": corrected_action,
            "finding": finding,
        }
    )


def dedupe_loss_audit(valid_records: DataFrame) -> DataFrame:
    """Return transfers superseded by a call with the same hash, with both actions and amounts."""
    details = struct(
        "token_symbol",
        tx.record_action().alias("action"),
        tx.token_amount().alias("amount"),
    )
    records = valid_records.select(
        *TRANSACTION_KEY, *FETCH_ORDER, "kind", details.alias("meaning")
    )

    def latest_where(condition: Column) -> Column:
        return max_by("meaning", when(condition, struct(*FETCH_ORDER)))

    latest_by_kind = records.groupBy(*TRANSACTION_KEY).agg(
        latest_where(tx.is_transfer()).alias("lost"),
        latest_where(tx.is_call()).alias("kept"),
    )
    return latest_by_kind.dropna(subset=["lost", "kept"]).selectExpr(
        *TRANSACTION_KEY,
        "lost.token_symbol",
        "lost.action AS lost_action",
        "kept.action AS kept_action",
        "lost.amount AS lost_amount",
        "kept.amount AS kept_amount",
    )
