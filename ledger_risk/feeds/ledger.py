"""Build the ledger from the feed records of listed wallets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from ledger_risk.feeds.records import TRANSACTION_KEY, dedupe_candidate
from ledger_risk.feeds.wallets import validate_wallet_entries, get_listed_wallets
from ledger_risk.functions import transactions as tx
from ledger_risk.operators.latest import latest_per_key
from ledger_risk.operators.lookup import lookup_join
from ledger_risk.rules import DEFAULT_RULES, FeedRules
from ledger_risk.sources.scratch import scratch_table


def transaction_columns(rules: FeedRules = DEFAULT_RULES) -> list[Column]:
    """Return the ledger columns of a raw record: time, block, action, amount, asset and pool."""
    return [
        tx.number_or_zero("time_text").alias("epoch_seconds"),
        tx.number_or_zero("block_text").alias("block_number"),
        tx.record_action(rules).alias("action"),
        tx.token_amount().alias("amount"),
        tx.asset_symbol().alias("asset_symbol"),
        tx.pool_id().alias("pool_id"),
    ]


def dedupe_listed_candidates(
    candidates: DataFrame, wallet_list: DataFrame
) -> DataFrame:
    """Return the top-priority `candidate` per transaction of listed wallets, with `times_listed`.

    Unlisted wallets are filtered out before the deduplication shuffle. Materialize `candidates`
    before calling this function.
    """
    flattened = candidates.select("candidate.*").filter("wallet IS NOT NULL")
    listed = lookup_join(flattened, get_listed_wallets(wallet_list), ["wallet"])
    return latest_per_key(listed, TRANSACTION_KEY, ["precedence"])


def get_listed_transactions(
    valid_records: DataFrame, wallet_list: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Return `transaction_columns` and `times_listed` for each transaction of a listed wallet."""
    candidates = scratch_table(
        valid_records.select(dedupe_candidate(*transaction_columns(rules)))
    )
    return dedupe_listed_candidates(candidates, wallet_list)


def to_ledger(transactions: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Convert the output of `get_listed_transactions` to the nested ledger schema.

    Feeds have no USD prices, so `asset_price_usd` is always null.
    """
    if rules.count_every_listing:
        listings = explode(sequence(lit(1), "times_listed"))
        transactions = transactions.withColumn("listing", listings)
    action_data = struct(
        col("action").alias("action_type"),
        col("amount").cast("string").alias("amount"),
        "asset_symbol",
        lit(None).cast("string").alias("asset_price_usd"),
        "pool_id",
        col("wallet").alias("user_id"),
    )
    return transactions.select(
        tx.record_id().alias("record_id"),
        col("wallet").alias("user_wallet"),
        lit(rules.network).alias("network"),
        lit(rules.protocol).alias("protocol"),
        "tx_hash",
        tx.log_id(col("action")).alias("log_id"),
        "epoch_seconds",
        "block_number",
        "action",
        action_data.alias("action_data"),
    )


def build_ledger(
    valid_records: DataFrame, wallet_list: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Build nested ledger records from validated feed records and the wallet list."""
    return to_ledger(get_listed_transactions(valid_records, wallet_list, rules), rules)


def compute_ingest_counts(
    valid_records: DataFrame, wallet_list: DataFrame
) -> DataFrame:
    """Return each list entry's counts and outcome: 'skipped', 'no_transactions' or 'scored'."""
    tx_counts = valid_records.groupBy("wallet").agg(
        count_distinct("tx_hash").alias("transactions")
    )
    outcome = (
        when(~col("is_valid"), "skipped")
        .when(col("transactions").isNull(), "no_transactions")
        .otherwise("scored")
    )
    # Use the raw ID as the join key for invalid entries; null keys would skew a single partition.
    entries = validate_wallet_entries(wallet_list).withColumn(
        "wallet", coalesce("wallet", "wallet_id")
    )
    entry_counts = entries.join(
        tx_counts.withColumn("is_valid", lit(True)), ["wallet", "is_valid"], "left"
    )
    return entry_counts.select(
        "wallet_id",
        "times_listed",
        zeroifnull("transactions").alias("transactions"),
        outcome.alias("outcome"),
    )


def compute_ingest_totals(counts: DataFrame) -> dict[str, int]:
    """Aggregate `compute_ingest_counts` into addresses loaded and skipped, and wallets scored."""
    return (
        counts.selectExpr(
            "zeroifnull(sum(times_listed)) AS addresses_loaded",
            "zeroifnull(sum(times_listed) FILTER (WHERE outcome = 'skipped')) AS addresses_skipped",
            "count(DISTINCT lower(wallet_id)) FILTER (WHERE outcome = 'scored') AS wallets_scored",
        )
        .first()
        .asDict()
    )
