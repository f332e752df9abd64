"""Base class and helpers for streaming jobs, covering the query, its checkpoint and its target table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crescendo.sources import storage
from crescendo.sources.versioned import VersionedTable


class LiveTable(ABC):
    """A table in ``folder`` that a streaming query upserts into, one version per micro-batch.

    Writes are exactly-once: a restarted query resumes from the checkpoint stored next to the table, and a replayed
    batch is not written again if its version is already committed. Watermarks are not used because data can arrive
    months late and must still update the table.
    """

    keys: ClassVar[Sequence[str]]
    schema: ClassVar[str]
    bucket_by: ClassVar[str] = "artist_id"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = self._table("table", self.keys, self.schema)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose updated rows are passed to ``merge``."""

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the table."""
        commit_batch(self.table, batch, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``1 minute``), or with ``availableNow`` if unset."""
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", storage.join_path(self.folder, "checkpoint")
        ).start()

    def follow(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the table."""
        self.start(*streams, every=every).awaitTermination()
        return self.read()

    def _table(self, name: str, keys: Sequence[str], schema: str) -> VersionedTable:
        return VersionedTable(
            self.spark,
            storage.join_path(self.folder, name),
            keys,
            schema,
            bucket_by=self.bucket_by,
        )


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse, and unpersist it on exit so long-running queries do not leak cached data."""
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def commit_batch(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Commit a micro-batch, using its batch ID as the table version."""
    if not table.commit(batch_id, batch):
        # Spark updates its state store only as rows are consumed, so even a replayed batch must be evaluated.
        batch.write.format("noop").mode("append").save()
