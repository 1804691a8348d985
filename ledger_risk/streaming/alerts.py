"""Alerts for wallets that are liquidated soon after borrowing."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, sequence

from ledger_risk.functions.times import DAY, WEEK, period_number
from ledger_risk.ledger.events import action_is, clean_events
from ledger_risk.operators.tiles import tiled_join
from ledger_risk.rules import BORROW, LIQUIDATION
from ledger_risk.sources.batch_tables import BatchTable
from ledger_risk.sources.bucket_tables import BucketTable
from ledger_risk.streaming.job import StreamingJob

_TRACKED_RECORD_SCHEMA = """
    record_id string, wallet string, asset string, action string, seconds bigint, arrival bigint
"""
_ALERT_SCHEMA = """
    liquidation_id string, borrow_id string, wallet string, asset string,
    seconds_after_borrow bigint
"""
_BUCKETS_PER_WINDOW = 6


def _week_index() -> Column:
    """Return a record's week index. Valid event times span fewer than 17,000 weeks."""
    return period_number(col("seconds"), WEEK)


def _find_quick_liquidations(records: DataFrame, within: int) -> DataFrame:
    """Return the matching borrow-liquidation pairs in which at least one record `is_new`.

    The join key includes a time bucket, so a high-volume wallet's liquidations are only compared
    with borrows that are close in time.
    """
    bucket_width = max(within // _BUCKETS_PER_WINDOW, 1)
    seconds = col("seconds")
    buckets = sequence(
        period_number(seconds - within, bucket_width),
        period_number(seconds, bucket_width),
    )
    borrows = records.filter(action_is(BORROW)).withColumns(
        {"bucket": period_number(seconds, bucket_width), "loan_is_new": col("is_new")}
    )
    liquidations = (
        records.filter(action_is(LIQUIDATION))
        .withColumn("bucket", explode(buckets))
        .withColumn(
            "loan_is_new", expr("explode(if(is_new, array(true, false), array(true)))")
        )
    )
    pairs = tiled_join(
        borrows, liquidations, ["wallet", "asset", "bucket", "loan_is_new"]
    )
    alerts = pairs.toDF("loan", "call").selectExpr(
        "call.record_id AS liquidation_id",
        "loan.record_id AS borrow_id",
        "loan.wallet",
        "loan.asset",
        "call.seconds - loan.seconds AS seconds_after_borrow",
    )
    return alerts.filter(col("seconds_after_borrow").between(0, within))


class LiquidationAlerts(StreamingJob):
    """Raise an alert for each liquidation `within` seconds after a borrow of the same asset.

    Records can arrive out of order and arbitrarily late, so both kinds are stored in a table
    bucketed by week, and each batch reads only nearby weeks. A stream-stream join would keep all
    records in its state store and do a separate lookup for each pair of a high-volume wallet.
    """

    def __init__(self, spark: SparkSession, folder: str, within: int = DAY):
        super().__init__(folder)
        self._within = within
        self._watched = BucketTable(
            spark, f"{folder}/watched", _TRACKED_RECORD_SCHEMA, _week_index()
        )
        self._alerts = BatchTable(spark, f"{folder}/alerts", _ALERT_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Filter a `ledger_events` stream to borrows and liquidations with all required fields."""
        relevant = clean_events(stream).filter(action_is(BORROW, LIQUIDATION))
        return relevant.select(
            "record_id", "wallet", "asset", "action", "seconds"
        ).dropna()

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Append alerts for the pairs whose later-arriving record is in this batch."""
        if batch_id in self._alerts.batches():
            return
        weeks = [week for (week,) in rows.select(_week_index()).distinct().collect()]
        margin_weeks = math.ceil(self._within / WEEK)
        nearby_weeks = {
            week + offset
            for week in weeks
            for offset in range(-margin_weeks, margin_weeks + 1)
        }
        new_records = rows.distinct().join(
            self._watched.read(nearby_weeks), rows.columns, "left_anti"
        )
        self._watched.upsert(
            batch_id, new_records.withColumn("arrival", lit(batch_id).cast("long"))
        )
        records = self._watched.read(nearby_weeks).withColumn(
            "is_new", col("arrival") == batch_id
        )
        self._alerts.write(batch_id, _find_quick_liquidations(records, self._within))

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read()
