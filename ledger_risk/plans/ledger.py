"""Queries on ledger events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledger_risk.functions.numbers import ledger_amount
from ledger_risk.ledger import (
    activity,
    collateral,
    debt,
    events,
    lockstep,
    timing,
    validation,
)
from ledger_risk.plans.inputs import load_events, load_priced_records
from ledger_risk.sources.ledger_json import unnest_ledger_files
from ledger_risk.sources.scratch import new_scratch_path
from ledger_risk.sources.tables import read_table


def ledger_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all well-formed ledger JSON files into typed rows."""
    records = unnest_ledger_files(read_table(spark, data_dir, "ledger_exports"))
    return records.filter("pos IS NOT NULL").select(
        "export_id",
        "pos",
        "record_id",
        "user_wallet",
        "tx_hash",
        "epoch_seconds",
        "block_number",
        "action",
        "action_data.asset_symbol",
        ledger_amount(col("action_data.amount")).alias("amount"),
    )


def ledger_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the validation errors of each ledger record, and quarantine invalid records."""
    ledger = read_table(spark, data_dir, "ledger_events")
    output_dir = output_dir or new_scratch_path(spark, "validation")
    return validation.validate_ledger(ledger, output_dir, strict)


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger as the flat, typed events used for scoring."""
    source_columns = ["record_id", "wallet", "network", "protocol", "block_number"]
    event_columns = ["event_time", "event_date", "action", "asset", "amount"]
    return load_events(spark, data_dir).select(*source_columns, *event_columns)


def action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each wallet's events by action."""
    return events.action_summary(load_events(spark, data_dir))


def action_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive events of each wallet."""
    return timing.compute_action_gaps(load_events(spark, data_dir))


def gap_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the regularity of each wallet's event timing; irregular gaps suggest a human."""
    return timing.compute_gap_statistics(load_events(spark, data_dir))


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wallet's busiest hour."""
    return timing.find_activity_bursts(load_events(spark, data_dir))


def liquidation_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each wallet's activity in the week before each of its liquidations."""
    return timing.summarize_pre_liquidation_activity(load_events(spark, data_dir))


def lockstep_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallet pairs that performed the same action in the same block at least three times."""
    return lockstep.find_lockstep_pairs(load_events(spark, data_dir))


def priced_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its own USD price, or else the latest quote as of its event time."""
    return load_priced_records(spark, data_dir).drop("seconds", "event_date", "amount")


def running_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute debt per wallet and asset after every borrow, repayment and liquidation."""
    return debt.running_debt(load_events(spark, data_dir))


def repayment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each loan was repaid or liquidated, and how soon, using FIFO matching."""
    return debt.match_repayments(load_events(spark, data_dir)).drop("borrowed_at")


def daily_loan_to_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's loan-to-value ratio at daily closing prices."""
    quotes = read_table(spark, data_dir, "price_quotes")
    return collateral.daily_loan_to_value(load_events(spark, data_dir), quotes)


def market_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate USD volumes, liquidations and active wallets by asset and month, with subtotals."""
    return activity.compute_market_totals(load_priced_records(spark, data_dir))


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active wallets per network."""
    return activity.estimate_active_wallets(load_events(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and upper-tail amount quantiles per asset and action."""
    return activity.estimate_amount_quantiles(load_events(spark, data_dir))


def approx_busiest_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wallets with at least 1% of a day's events, with approximate counts."""
    return activity.estimate_busiest_wallets(load_events(spark, data_dir))
