"""Parquet tables with atomic, idempotent batch writes for restartable jobs.

A batch is staged outside the table, moved in as the partition `batch=<id>`, and committed by
writing a marker to `_commits`. Readers therefore never see a partial batch, and a replayed batch is
skipped. Concurrent writers are not supported. Superseded batches are retained, since readers may
still be using them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from ledger_risk.sources.filesystem import Draft, create_marker, list_names

BATCH = "batch"
COMPACTION_THRESHOLD = 16

_APPEND_MODE = "adds"
_OVERWRITE_MODE = "replaces"


class BatchTable:
    """A table in which each batch either appends rows or overwrites all previous batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(f"{schema}, {BATCH} bigint")
        self.columns = self._schema.names[:-1]
        self._drafts: dict[int, Draft] = {}

    def batches(self) -> list[int]:
        """Return the IDs of all committed batches in ascending order."""
        return sorted(self._commits())

    def stage(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch to a staging directory outside the table."""
        df.select(*self.columns).write.parquet(self._new_draft(batch_id))

    def commit(self, batch_id: int, replaces: bool = False) -> None:
        """Move a batch staged by this instance into the table and make it visible to readers."""
        with self._drafts.pop(batch_id) as draft:
            draft.publish(f"{BATCH}={batch_id}")
        mode = _OVERWRITE_MODE if replaces else _APPEND_MODE
        create_marker(self.spark, f"{self.path}/_commits/{batch_id}.{mode}")

    def write(self, batch_id: int, df: DataFrame, replaces: bool = False) -> None:
        """Stage and commit a batch, skipping it if it is already committed."""
        if batch_id not in self._commits():
            self.stage(batch_id, df)
            self.commit(batch_id, replaces)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.read_batches(self._live_batches())

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the rows written by the given committed batches."""
        return self._scan([self._folder(batch_id) for batch_id in batch_ids]).drop(
            BATCH
        )

    def _new_draft(self, batch_id: int) -> str:
        latest_id = max(self._commits(), default=-1)
        if batch_id <= latest_id:
            raise ValueError(
                f"batch {batch_id} must come after batch {latest_id} of {self.path}"
            )
        self._drafts[batch_id] = Draft(self.spark, self.path)
        return f"{self._drafts[batch_id].path}/{BATCH}={batch_id}"

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def _commits(self) -> dict[int, str]:
        markers = (
            name.split(".") for name in list_names(self.spark, f"{self.path}/_commits")
        )
        return {int(batch_id): mode for batch_id, mode in markers}

    def _live_batches(self) -> list[int]:
        commits = self._commits()
        base_id = max(
            (batch_id for batch_id in commits if commits[batch_id] == _OVERWRITE_MODE),
            default=0,
        )
        return sorted(batch_id for batch_id in commits if batch_id >= base_id)

    def _scan(self, partition_dirs: Sequence[str]) -> DataFrame:
        if not partition_dirs:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*partition_dirs).select(*self._schema.names)


class MergeTable(BatchTable):
    """A merge-on-read table whose upsert cost scales with the changes, not the table size.

    An upsert writes only the changed rows. At read time, `merge` combines the versions of each row
    and can use their batch IDs from the `batch` column. Once there are `compact_after` live
    batches, the next upsert compacts the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._compact_after = compact_after

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert a batch of new and changed rows, skipping it if it is already committed."""
        if len(self._live_batches()) < self._compact_after:
            self.write(batch_id, changes)
        else:
            new_versions = changes.select(*self.columns, lit(batch_id).alias(BATCH))
            self.write(
                batch_id,
                self._merge(self.versions().unionByName(new_versions)),
                replaces=True,
            )

    def versions(self) -> DataFrame:
        """Read the row versions of all live batches without merging them."""
        return self._scan([self._folder(batch_id) for batch_id in self._live_batches()])

    def read(
        self, keys_df: DataFrame | None = None, predicate: Column | str = "true"
    ) -> DataFrame:
        """Read the merged rows, optionally filtering row versions before the merge.

        Args:
            keys_df: Read only versions that match one of its rows on all of its columns (semi join).
            predicate: Read only versions that satisfy this filter, which allows file skipping. If a
                version satisfies it, so must all versions that supersede it.
        """
        versions = self.versions().filter(predicate)
        if keys_df is not None:
            versions = versions.join(keys_df, keys_df.columns, "left_semi")
        return self._merge(versions).select(*self.columns)


def last_write_wins(
    *keys: str, order: Sequence[str] = (BATCH,), **aggregations: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Build a merge function that keeps the latest version per key by `order` (nulls are oldest).

    Columns named in `aggregations` are aggregated over all versions instead. Keys must be unique
    within a batch, so each key has few versions and a plain window is sufficient. Unlike a
    whole-row aggregate, a window allows column pruning.
    """

    def merge(versions: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*keys).orderBy(*map(desc, order))
        full_window = latest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        agg_exprs = {
            name: agg_fn(name).over(full_window).cast(versions.schema[name].dataType)
            for name, agg_fn in aggregations.items()
        }
        ranked_df = versions.withColumns(
            {**agg_exprs, "_age": row_number().over(latest_first)}
        )
        return ranked_df.filter("_age = 1").drop("_age")

    return merge
