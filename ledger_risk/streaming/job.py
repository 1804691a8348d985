"""Base class and helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledger_risk.session import temporary_settings


class StreamingJob(ABC):
    """Base class for a job that owns `folder` and stores its tables and checkpoint there.

    `settings` apply only to this job's query, not to the rest of the session.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, folder: str, settings: Mapping[str, str] | None = None):
        self.folder = folder
        self.settings = settings or {}

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before `foreachBatch`. Stateful operations belong here."""
        return stream

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. A restart may replay the last batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last committed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '1 minute', or `availableNow` by default."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with temporary_settings(stream.sparkSession, self.settings):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self.store)
                .option("checkpointLocation", f"{self.folder}/_progress")
                .trigger(**trigger)
                .start()
            )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch while it is written to several tables, then unpersist it."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
