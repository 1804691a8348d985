"""Wallet-to-wallet transfers of deposit tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lower, max_by, size, struct

from ledger_risk.feeds.records import FETCH_ORDER
from ledger_risk.functions.times import DAY
from ledger_risk.functions.transactions import is_transfer, number_or_zero
from ledger_risk.operators.asof import asof_join

_ROUTE_KEYS = ("sender", "receiver", "token_symbol")


def extract_peer_transfers(valid_records: DataFrame, markets: DataFrame) -> DataFrame:
    """Extract transfers between distinct wallets, deduplicated across feeds.

    Transfers to and from lending markets are deposits and withdrawals, and are excluded.
    """
    transfers = (
        valid_records.filter(is_transfer())
        .withColumns({"sender": lower("tx_from"), "receiver": lower("tx_to")})
        .filter("sender != '' AND receiver != '' AND sender != receiver")
    )
    # Spark broadcasts the markets if their file is small, and otherwise splits skewed partitions.
    for side in ("sender", "receiver"):
        market_addresses = markets.select(col("market_address").alias(side))
        transfers = transfers.join(market_addresses, side, "left_anti")
    last_fetched_time = max_by(number_or_zero("time_text"), struct(*FETCH_ORDER))
    return transfers.groupBy("tx_hash", *_ROUTE_KEYS).agg(
        last_fetched_time.alias("seconds")
    )


def build_transfer_edges(transfers: DataFrame) -> DataFrame:
    """Aggregate peer transfers by sender and receiver, with counts and first and last times."""
    # Validation only accepts allowlisted tokens, which bounds the size of collect_set.
    return transfers.groupBy("sender", "receiver").agg(
        count("*").alias("transfers"),
        size(collect_set("token_symbol")).cast("long").alias("tokens"),
        F.min("seconds").alias("first_seconds"),
        F.max("seconds").alias("last_seconds"),
    )


def find_round_trips(transfers: DataFrame, max_seconds: int = DAY) -> DataFrame:
    """Match peer transfers to the earliest return of the same token within `max_seconds`.

    An as-of join keeps the cost proportional to the number of transfers, even for two wallets that
    trade back and forth frequently. `transfers` should be materialised or checkpointed.
    """
    # Subtract one second so that a return only matches strictly earlier transfers.
    returns = transfers.selectExpr(
        "receiver AS sender",
        "sender AS receiver",
        "token_symbol",
        "seconds - 1 AS seconds",
        "struct(tx_hash, seconds) AS reply",
    )
    matched = asof_join(transfers, returns, _ROUTE_KEYS, "seconds", "reply", ahead=True)
    return matched.selectExpr(
        "tx_hash",
        *_ROUTE_KEYS,
        "reply.tx_hash AS return_hash",
        "reply.seconds - seconds AS seconds_to_return",
    ).filter(col("seconds_to_return") <= max_seconds)
