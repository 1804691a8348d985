"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.session import temporary_settings
from ledger_risk.sources.filesystem import TemporaryFolder, replacing

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, a materialized table's shuffle files remain until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledger-risk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _application_folder(spark: SparkSession) -> str:
    return f"{_get_shared_dir(spark)}/ledger-risk-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, grouped by application for later cleanup."""
    return f"{_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that later actions do not recompute it."""
    _get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return the written table."""
    with replacing(rows.sparkSession, path) as target:
        rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as a Parquet table.

    This enables column pruning and gives the planner accurate size statistics. Iterative algorithms
    need those, because a checkpoint inherits its plan's size estimate, which every join multiplies.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


class Workspace:
    """Context manager that tracks a computation's scratch tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a scratch table that stays readable until it is released."""
        folder = TemporaryFolder(
            self._spark, f"{_application_folder(self._spark)}/work"
        )
        with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            table = write_table(rows, f"{folder.path}/table")
        self._folders[table] = folder
        return table

    def replace(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, which may depend on `table`, and then release `table`."""
        new_table = self.store(rows)
        self.release(table)
        return new_table

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a table that outlives the workspace."""
        return self.retain(self.store(rows))

    def retain(self, table: DataFrame) -> DataFrame:
        """Exclude a table returned by `store` from cleanup, so that it outlives the workspace."""
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()
