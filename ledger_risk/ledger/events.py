"""Flatten nested ledger records into the typed events used by all downstream analyses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, timestamp_seconds, zeroifnull

from ledger_risk.functions.numbers import ledger_amount
from ledger_risk.functions.times import utc_date, valid_seconds_or_null

# Core event columns, excluding source metadata and raw fields.
TYPED_COLUMNS = (
    "record_id",
    "wallet",
    "seconds",
    "event_time",
    "event_date",
    "action",
    "asset",
    "amount",
)


def clean_events(ledger: DataFrame) -> DataFrame:
    """Cast and flatten ledger records, dropping only those with a null wallet.

    `wallet` and `asset` are not normalized, and `action` is lowercased. `seconds`, `event_time` and
    `event_date` are null for out-of-range timestamps. `amount` is 0 if missing and null if
    unparseable. Duplicate rows and all other columns are preserved.
    """
    seconds = valid_seconds_or_null(col("epoch_seconds"))
    typed_columns = {
        "seconds": seconds,
        "event_time": timestamp_seconds(seconds),
        "event_date": utc_date(seconds),
        "action": lower("action"),
        "asset": col("action_data.asset_symbol"),
        "amount": ledger_amount(col("action_data.amount")),
    }
    with_wallet = ledger.withColumnRenamed("user_wallet", "wallet").filter(
        "wallet IS NOT NULL"
    )
    return with_wallet.withColumns(typed_columns)


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Return the events that have a valid timestamp."""
    return events.filter("seconds IS NOT NULL")


def dedupe_records(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `record_id` and `columns` and deduplicate. Assumes rows sharing an ID are identical."""
    return events.select("record_id", *columns).distinct()


def action_is(*actions: str) -> Column:
    """Return whether the event's action is one of `actions`."""
    return col("action").isin(*actions)


def action_summary(events: DataFrame) -> DataFrame:
    """Compute the event count, total amount, event share and time range per wallet and action."""
    per_action = (
        events.filter("action IS NOT NULL")
        .groupBy("wallet", "action")
        .agg(
            count("*").alias("events"),
            zeroifnull(F.sum("amount")).alias("total_amount"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    share = (col("events") / F.sum("events").over(Window.partitionBy("wallet"))).alias(
        "share"
    )
    return per_action.select(
        "wallet", "action", "events", "total_amount", share, "first_time", "last_time"
    )
