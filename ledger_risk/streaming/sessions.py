"""Gap-based sessionization that handles arbitrarily late data.

Spark's `session_window` needs a watermark to emit changes, which would drop late rows. Instead,
each micro-batch is merged with the stored sessions for the wallets and weeks it affects.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_seconds,
    when,
)

from ledger_risk.functions.times import period_number
from ledger_risk.ledger.events import action_is, clean_events, filter_timed_events
from ledger_risk.rules import BORROW
from ledger_risk.sources.batch_tables import MergeTable, last_write_wins
from ledger_risk.sources.scratch import checkpoint
from ledger_risk.streaming.job import StreamingJob
from ledger_risk.streaming.state import build_time_range_filter

_SESSION_SCHEMA = (
    "wallet string, start bigint, end bigint, events bigint, borrows bigint"
)


def _filter_active_sessions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each session, dropping tombstones.

    A session that was merged into another is overwritten by a tombstone row with zero events.
    """
    return last_write_wins("wallet", "start")(versions).filter("events > 0")


def _build_session_fragments(events: DataFrame, max_gap: int) -> DataFrame:
    """Pre-aggregate events per wallet and `max_gap`-second bucket, which never spans two sessions."""
    bucket = period_number(col("seconds"), max_gap).alias("cell")
    grouped = filter_timed_events(events).groupBy("wallet", bucket)
    return grouped.agg(
        F.min("seconds").alias("start"),
        F.max("seconds").alias("end"),
        count("*").alias("events"),
        count_if(action_is(BORROW)).alias("borrows"),
    ).drop("cell")


def _compute_session_updates(
    stored: DataFrame, fragments: DataFrame, max_gap: int
) -> DataFrame:
    """Return new, extended and merged sessions, plus tombstones for the stored ones they replace."""
    intervals = stored.withColumn("is_new", lit(False)).unionByName(
        fragments.withColumn("is_new", lit(True))
    )
    # A wallet has at most two intervals per `max_gap` seconds, so the time range bounds window size.
    wallet_window = Window.partitionBy("wallet").orderBy("start", "is_new")
    prev_max_end = F.max("end").over(
        wallet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col("start") - prev_max_end > max_gap, lit(True))
    sessionized = intervals.withColumn("opens", is_session_start).withColumn(
        "session", count_if("opens").over(wallet_window)
    )
    session_window = Window.partitionBy("wallet", "session")
    totals = {
        name: when(col("opens"), F.sum(name).over(session_window)).otherwise(0)
        for name in ("events", "borrows")
    }
    merged = sessionized.withColumns(
        {
            **totals,
            "end": F.max("end").over(session_window),
            "changed": F.max("is_new").over(session_window),
        }
    )
    return merged.filter("changed AND (opens OR NOT is_new)")


class SessionStream(StreamingJob):
    """Group each wallet's `ledger_events` into sessions that end after `max_gap` idle seconds."""

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 1_800):
        super().__init__(folder)
        self._max_gap = max_gap
        self._sessions = MergeTable(
            spark, f"{folder}/sessions", _SESSION_SCHEMA, _filter_active_sessions
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the sessions that the batch changes and tombstone those it supersedes."""
        fragments = checkpoint(
            _build_session_fragments(clean_events(rows), self._max_gap)
        )
        time_filter = build_time_range_filter(
            fragments.select("start", "end"), self._max_gap, "start", "end"
        )
        stored = self._sessions.read(fragments.select("wallet").distinct(), time_filter)
        updates = _compute_session_updates(stored, fragments, self._max_gap)
        self._sessions.upsert(batch_id, updates.sortWithinPartitions("start"))

    def read(self) -> DataFrame:
        """Return all sessions, including open ones, with their `events` and `borrows` counts."""
        return self._sessions.read().select(
            "wallet",
            timestamp_seconds("start").alias("session_start"),
            timestamp_seconds("end").alias("session_end"),
            "events",
            "borrows",
        )
