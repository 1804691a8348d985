"""Input loaders shared by the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledger_risk.feeds.records import get_valid_records
from ledger_risk.feeds.responses import parse_responses
from ledger_risk.ledger.events import clean_events
from ledger_risk.ledger.prices import dedupe_and_price_records
from ledger_risk.scoring.features import wallet_features
from ledger_risk.scoring.scale import Population
from ledger_risk.sources.tables import read_table

# Default cutoff for queries that compare an earlier state with a later one.
DEFAULT_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the ledger events."""
    return clean_events(read_table(spark, data_dir, "ledger_events"))


def load_priced_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned, deduplicated records with their USD prices."""
    return dedupe_and_price_records(
        load_events(spark, data_dir), read_table(spark, data_dir, "price_quotes")
    )


def load_population(
    spark: SparkSession, data_dir: str, ingested_before: datetime | None = None
) -> Population:
    """Score all ledger wallets relative to each other, optionally as of an ingestion time."""
    events = load_events(spark, data_dir)
    if ingested_before:
        events = events.filter(col("ingested_at") < ingested_before)
    return Population.of(wallet_features(events))


def load_explorer_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the explorer responses, parsed and classified by outcome."""
    return parse_responses(read_table(spark, data_dir, "explorer_responses"))


def load_valid_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed records that pass validation."""
    return get_valid_records(load_explorer_responses(spark, data_dir))


def load_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the valid feed records and the wallet list."""
    return load_valid_feed_records(spark, data_dir), read_table(
        spark, data_dir, "wallet_list"
    )
