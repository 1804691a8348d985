"""Risk signals derived from the feeds that the 13 scoring features do not capture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lower,
    regexp_extract,
    substring_index,
    when,
)

from ledger_risk.feeds.records import FETCH_ORDER, TRANSACTION_KEY, dedupe_transactions
from ledger_risk.functions import transactions as tx
from ledger_risk.functions.numbers import from_base_units, hex_to_double, sum_where
from ledger_risk.functions.text import lower_or_empty
from ledger_risk.operators.latest import latest_per_key
from ledger_risk.operators.lookup import lookup_join
from ledger_risk.sources.scratch import checkpoint

_FLOW_ACTIONS = {
    "deposited": "deposit",
    "withdrawn": "withdraw",
    "received": "cToken_transfer_in",
    "sent": "cToken_transfer_out",
}

# Market methods whose first argument is an amount of the underlying asset.
AMOUNT_METHODS = ("borrow", "repayborrow", "repay", "mint", "redeemunderlying")

# Calldata starts with a four-byte selector and a 32-byte first argument.
_ARGUMENT_DIGITS = 64
_FIRST_ARGUMENT_PATTERN = r"\A0x[0-9a-fA-F]{8}([0-9a-fA-F]{64})"


def collateral_flows(valid_records: DataFrame) -> DataFrame:
    """Sum deposits, withdrawals and transfers per wallet and deposit token.

    Unlike in the ledger, a call does not supersede its transfer, and one transaction can contain
    multiple transfers.
    """
    transfers = valid_records.filter(tx.is_transfer()).select(
        *TRANSACTION_KEY,
        *FETCH_ORDER,
        "token_symbol",
        lower_or_empty("tx_from").alias("sender"),
        lower_or_empty("tx_to").alias("receiver"),
        tx.record_action().alias("action"),
        tx.token_amount().alias("amount"),
    )
    wallet_transfers = transfers.filter(col("action").isin(*_FLOW_ACTIONS.values()))
    deduped = latest_per_key(
        wallet_transfers,
        [*TRANSACTION_KEY, "token_symbol", "sender", "receiver"],
        FETCH_ORDER,
    )
    flow_aggs = [
        sum_where(col("action") == action, col("amount")).alias(name)
        for name, action in _FLOW_ACTIONS.items()
    ]
    return deduped.groupBy("wallet", "token_symbol").agg(
        count("*").alias("movements"), *flow_aggs
    )


def count_failed_repayments(valid_records: DataFrame) -> DataFrame:
    """Count each wallet's total, failed and unresolved repayment calls.

    A failure is resolved by any successful repayment to the same contract at or after its time.
    """
    fn_name = lower("function_name")
    calls = dedupe_transactions(
        valid_records.filter(tx.is_call()),
        (fn_name.contains("repay") & ~fn_name.contains("liquidate")).alias(
            "is_repayment"
        ),
        col("is_error").eqNullSafe("1").alias("failed"),
        lower_or_empty("tx_to").alias("contract"),
        tx.number_or_zero("time_text").alias("seconds"),
    )
    join_keys = ["wallet", "contract"]
    repayments = checkpoint(
        calls.filter("is_repayment").select(*join_keys, "failed", "seconds")
    )
    successes = repayments.filter("NOT failed").groupBy(*join_keys)
    last_successes = successes.agg(F.max("seconds").alias("last_success"))
    return (
        lookup_join(repayments, last_successes, join_keys, "left")
        .groupBy("wallet")
        .agg(
            count("*").alias("repay_calls"),
            count_if("failed").alias("failed_calls"),
            expr(
                "count_if(last_success IS NULL OR seconds > last_success) AS unresolved_calls"
            ),
        )
    )


def decode_call_amounts(valid_records: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the underlying asset of each lending market call and the amount in its calldata.

    `outcome` is 'unreadable' if the calldata has no first argument, 'everything' if the argument
    is the maximum uint256 value, which requests the full balance, and 'decoded' otherwise.
    """
    calls = dedupe_transactions(
        valid_records.filter(tx.is_call()),
        lower("tx_to").alias("market_address"),
        substring_index(lower("function_name"), "(", 1).alias("method"),
        lower(regexp_extract("call_input", _FIRST_ARGUMENT_PATTERN, 1)).alias(
            "argument"
        ),
    )
    argument = col("argument")
    outcome = (
        when(argument == "f" * _ARGUMENT_DIGITS, "everything")
        .when(argument != "", "decoded")
        .otherwise("unreadable")
    )
    amount = from_base_units(
        hex_to_double(argument, _ARGUMENT_DIGITS), col("asset_decimals")
    )
    lending_calls = calls.filter(col("method").isin(*AMOUNT_METHODS))
    return lending_calls.join(markets, "market_address").select(
        *TRANSACTION_KEY,
        "method",
        "asset_symbol",
        outcome.alias("outcome"),
        when(outcome == "decoded", amount).alias("amount"),
    )
