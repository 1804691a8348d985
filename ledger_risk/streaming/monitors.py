"""Streaming aggregations for dashboards. State grows with the time range, not the row count."""

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.feeds.responses import (
    compute_fetch_failure_rates,
    get_response_outcomes,
)
from ledger_risk.ledger.activity import compute_hourly_activity
from ledger_risk.ledger.events import clean_events
from ledger_risk.sources.batch_tables import MergeTable, last_write_wins
from ledger_risk.streaming.job import StreamingJob
from ledger_risk.streaming.state import STATE_PARTITIONS_SETTING

_ACTIVITY_SCHEMA = """
    hour_start timestamp, asset string, events bigint, liquidations bigint,
    deposited double, borrowed double, repaid double
"""
_HEALTH_SCHEMA = """
    period_start timestamp, feed string, responses bigint, api_errors bigint,
    transport_errors bigint, failure_rate double
"""


class _AggregationMonitor(StreamingJob):
    """Upsert the groups updated by each micro-batch of a streaming aggregation."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state_partitions: int,
        schema: str,
        *keys: str,
    ):
        super().__init__(folder, {STATE_PARTITIONS_SETTING: str(state_partitions)})
        self._totals = MergeTable(
            spark, f"{folder}/totals", schema, last_write_wins(*keys)
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the updated groups, correcting earlier windows when data arrives late."""
        if batch_id in self._totals.batches():
            # A replayed batch must still be evaluated, or the aggregation state is not updated.
            rows.write.format("noop").mode("append").save()
        else:
            self._totals.upsert(batch_id, rows)

    def read(self) -> DataFrame:
        """Return the current totals for all windows, including the latest."""
        return self._totals.read()


class HourlyActivityMonitor(_AggregationMonitor):
    """Track lending activity and liquidations per asset and hour of event time."""

    def __init__(self, spark: SparkSession, folder: str, state_partitions: int = 8):
        super().__init__(
            spark, folder, state_partitions, _ACTIVITY_SCHEMA, "hour_start", "asset"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Aggregate a stream of `ledger_events`."""
        return compute_hourly_activity(clean_events(stream))


class FetchHealthMonitor(_AggregationMonitor):
    """Track the explorer's failure rate over a one-hour sliding window, as data gaps distort scores."""

    def __init__(self, spark: SparkSession, folder: str, state_partitions: int = 8):
        super().__init__(
            spark, folder, state_partitions, _HEALTH_SCHEMA, "period_start", "feed"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Aggregate a stream of `explorer_responses`."""
        return compute_fetch_failure_rates(get_response_outcomes(stream))
