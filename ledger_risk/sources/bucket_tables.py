"""Batch tables partitioned by bucket, so that each batch writes only the buckets it changes."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledger_risk.sources.batch_tables import BATCH, COMPACTION_THRESHOLD, BatchTable
from ledger_risk.sources.filesystem import read_text, write_text
from ledger_risk.sources.scratch import checkpoint

_BUCKET_COLUMN = "bucket"
_MANIFEST_FILE = "_buckets.json"


class BucketTable(BatchTable):
    """A merge-on-read table like `MergeTable`, but read and compacted per bucket.

    `bucket` computes each row's bucket ID, and must assign all versions of a row to the same bucket
    for the lifetime of the table. Each batch writes a manifest that maps every bucket to the
    batches containing its row versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket: Column,
        merge: Callable[[DataFrame], DataFrame] = lambda versions: versions,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, schema)
        self._bucket = bucket.alias(_BUCKET_COLUMN)
        self._merge = merge
        self._compact_after = compact_after

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert a batch unless already committed, compacting changed buckets at the threshold."""
        if batch_id in self.batches():
            return
        df, manifest = checkpoint(changes.select(*self.columns)), self._holders()
        changed_buckets = [
            bucket for (bucket,) in df.select(self._bucket).distinct().collect()
        ]
        if to_compact := [
            b
            for b in changed_buckets
            if len(manifest.get(b, ())) >= self._compact_after
        ]:
            new_versions = df.filter(self._bucket.isin(to_compact)).withColumn(
                BATCH, lit(batch_id)
            )
            compacted_df = self._merge(
                self.versions(to_compact).unionByName(new_versions)
            ).select(*self.columns)
            df = df.filter(~self._bucket.isin(to_compact)).unionByName(compacted_df)
        manifest |= dict.fromkeys(to_compact, ())
        manifest |= {
            bucket: [*manifest.get(bucket, ()), batch_id] for bucket in changed_buckets
        }
        staging_dir = self._new_draft(batch_id)
        bucketed_df = df.select("*", self._bucket).hint("rebalance", _BUCKET_COLUMN)
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(staging_dir)
        write_text(self.spark, f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(manifest))
        self.commit(batch_id)

    def buckets_of(self, batch_id: int) -> list[int]:
        """Return the buckets changed by `batch_id`, which must be the latest batch."""
        return [
            bucket
            for bucket, batch_ids in self._holders().items()
            if batch_id in batch_ids
        ]

    def versions(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the unmerged row versions of the given buckets (all buckets by default)."""
        manifest = self._holders()
        selected = (
            manifest.keys() if buckets is None else manifest.keys() & set(buckets)
        )
        return self._scan(
            [
                f"{self._folder(n)}/{_BUCKET_COLUMN}={b}"
                for b in selected
                for n in manifest[b]
            ]
        )

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the merged rows of the given buckets (all buckets by default)."""
        return self._merge(self.versions(buckets)).select(*self.columns)

    def _holders(self) -> dict[int, list[int]]:
        if not (committed_ids := self.batches()):
            return {}
        manifest = json.loads(
            read_text(self.spark, f"{self._folder(committed_ids[-1])}/{_MANIFEST_FILE}")
        )
        return {int(bucket): batch_ids for bucket, batch_ids in manifest.items()}
