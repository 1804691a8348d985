"""Queries on the graph of transfers between wallets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from ledger_risk.network import reach, rings, transfers
from ledger_risk.plans.inputs import (
    load_events,
    load_valid_feed_records,
    load_population,
)
from ledger_risk.scoring.scale import score_events
from ledger_risk.sources.scratch import checkpoint
from ledger_risk.sources.tables import read_table


def _load_peer_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    markets = read_table(spark, data_dir, "lending_markets")
    return transfers.extract_peer_transfers(
        load_valid_feed_records(spark, data_dir), markets
    )


def transfer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed edges of deposit token transfers, with counts and timestamps."""
    return transfers.build_transfer_edges(_load_peer_transfers(spark, data_dir))


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that return to the sender within a day, which inflates activity."""
    return transfers.find_round_trips(checkpoint(_load_peer_transfers(spark, data_dir)))


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wallets into the connected components of the transfer graph."""
    return reach.find_wallet_clusters(transfer_edges(spark, data_dir))


def liquidation_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from each wallet to the nearest liquidated wallet."""
    return reach.compute_liquidation_distance(
        transfer_edges(spark, data_dir), load_events(spark, data_dir)
    )


def funding_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each wallet's first incoming tokens back to the originating wallet."""
    return reach.find_funding_roots(transfer_edges(spark, data_dir))


def propagated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each wallet's score with those of its transfer counterparties."""
    scores = load_population(spark, data_dir).scores
    return reach.propagate_scores(transfer_edges(spark, data_dir), scores)


def operator_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallet rings likely run by a single operator, with the evidence and score gain."""
    events = load_events(spark, data_dir).withColumn("wallet", lower("wallet"))
    links = rings.find_suspicious_links(events, _load_peer_transfers(spark, data_dir))
    return rings.find_operator_rings(links, score_events(events))
