"""A feature table updated incrementally from ledger deliveries, without rereading earlier ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, pmod, xxhash64

from ledger_risk.ledger.events import clean_events
from ledger_risk.scoring.features import (
    features_from_partial_aggs,
    merge_measure_exprs,
    preaggregate_events,
)
from ledger_risk.session import get_shuffle_partitions
from ledger_risk.sources.batch_tables import COMPACTION_THRESHOLD, last_write_wins
from ledger_risk.sources.bucket_tables import BucketTable
from ledger_risk.sources.filesystem import exists, read_text, write_text

_PARTIAL_AGGREGATE_SCHEMA = """
    wallet string, action string, month_start date, events bigint, timed_events bigint,
    amount double, first_second bigint, last_second bigint, day_mask int,
    last_ingested_at timestamp, last_delivery bigint
"""

_FEATURE_SCHEMA = """
    wallet string, num_deposits bigint, total_deposited double, num_borrows bigint,
    total_borrowed double, num_repays bigint, total_repaid double, repay_ratio double,
    num_liquidations bigint, borrow_to_deposit_ratio double, num_actions bigint,
    avg_time_between_actions double, distinct_days_active bigint, action_entropy double,
    last_ingested_at timestamp, deliveries int
"""

_INGEST_AGGREGATIONS = {"last_ingested_at": F.max}


def _merge_partial_aggregates(tallies: DataFrame) -> DataFrame:
    merge_exprs = merge_measure_exprs(
        {"day_mask": bit_or, "last_delivery": F.max, **_INGEST_AGGREGATIONS}
    )
    return tallies.groupBy("wallet", "action", "month_start").agg(*merge_exprs)


class FeatureStore:
    """Per-wallet `features` and the partial aggregates (`tallies`) used to refresh them.

    Both tables are bucketed by a hash of the wallet, so a delivery reads and compacts only the
    buckets containing its wallets. The number of `buckets` is fixed when the store is created and
    defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compact_after: int = COMPACTION_THRESHOLD,
        buckets: int | None = None,
    ):
        if not exists(spark, f"{folder}/_bucket_count"):
            write_text(
                spark,
                f"{folder}/_bucket_count",
                str(buckets or get_shuffle_partitions(spark)),
            )
        num_buckets = int(read_text(spark, f"{folder}/_bucket_count"))
        bucket = pmod(xxhash64("wallet"), lit(num_buckets))
        make_table = partial(
            BucketTable, spark, bucket=bucket, compact_after=compact_after
        )
        self._tallies = make_table(
            f"{folder}/tallies",
            _PARTIAL_AGGREGATE_SCHEMA,
            merge=_merge_partial_aggregates,
        )
        # Each delivery writes `deliveries` = 1 for its wallets, and the merge sums these values.
        merge_latest = last_write_wins("wallet", deliveries=F.sum)
        self._features = make_table(
            f"{folder}/features", _FEATURE_SCHEMA, merge=merge_latest
        )

    def apply(self, delivery_id: int, ledger: DataFrame) -> None:
        """Upsert features for the wallets in a delivery, which may be empty or contain late events.

        Delivery IDs must be increasing. Retrying a delivery is idempotent, even after a partial
        failure.

        Raises:
            ValueError: If another delivery was partially applied and has not been retried.
        """
        committed_ids = self._features.batches()
        if delivery_id in committed_ids:
            return
        if incomplete_ids := set(self._tallies.batches()) - {
            delivery_id,
            *committed_ids,
        }:
            raise ValueError(
                f"delivery {min(incomplete_ids)} is unfinished; offer it again first"
            )
        last_ingested_at = F.max("ingested_at").alias("last_ingested_at")
        last_delivery = lit(delivery_id).cast("long").alias("last_delivery")
        new_aggs = preaggregate_events(
            clean_events(ledger), ["wallet"], last_ingested_at, last_delivery
        )
        self._tallies.upsert(delivery_id, new_aggs)
        partial_aggs = self._tallies.versions(self._tallies.buckets_of(delivery_id))
        changed_wallets = (
            partial_aggs.filter(col("last_delivery") == delivery_id)
            .select("wallet")
            .distinct()
        )
        features = features_from_partial_aggs(
            partial_aggs.join(changed_wallets, "wallet"), extra=_INGEST_AGGREGATIONS
        )
        self._features.upsert(delivery_id, features.withColumn("deliveries", lit(1)))

    def read(self) -> DataFrame:
        """Return the 13 features, `last_ingested_at` and the `deliveries` count for each wallet."""
        return self._features.read()
