"""Helpers for looking up a stream's history at a cost that scales with batch size, not history."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from ledger_risk.functions.times import WEEK, period_number

# Each shuffle partition has its own state store, which every micro-batch must commit.
STATE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# For state that grows with the ledger: keep it on disk in RocksDB and upload only the changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A longer predicate would cost more than it saves, so the ranges with the smallest gaps are merged.
_MAX_TIME_RANGES = 16


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, no matter how late the duplicates arrive.

    Streaming `dropDuplicates` shuffles all rows with the same key to one task, so duplicates within
    each Arrow batch are dropped before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_at": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("_at", "min")])
            yield batch.take(first_indices["_at_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def build_time_range_filter(
    times: DataFrame, margin: int, start_col: str = "seconds", end_col: str = "seconds"
) -> str:
    """Build a SQL predicate matching a superset of the stored rows within `margin` of `times`.

    Each stored row covers the interval from `start_col` to `end_col`. Every column of `times` must
    hold valid epoch seconds, which span fewer than 17,000 weeks. The predicate enables data
    skipping on files sorted by time.
    """
    week_col = explode(
        array(*(period_number(col(name), WEEK) for name in times.columns))
    )
    weeks = np.sort([week for (week,) in times.select(week_col).distinct().collect()])
    if not weeks.size:
        return "false"
    gaps = np.diff(weeks)
    top_gap_indices = np.argsort(-gaps)[: _MAX_TIME_RANGES - 1]
    periods = np.split(weeks, np.sort(top_gap_indices[gaps[top_gap_indices] > 1]) + 1)
    return " OR ".join(
        f"{end_col} >= {period[0] * WEEK - margin} AND {start_col} < {(period[-1] + 1) * WEEK + margin}"
        for period in periods
    )
