"""Base class and shared helpers for streaming jobs."""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.sources.replay import MIN_SPANS, Replay
from candlewick.sources.store import KeyedTable


class StreamJob(ABC):
    """A streaming query that writes to tables with exactly-once semantics.

    On restart, Spark retries the last micro-batch with the same batch ID. Jobs read the table
    snapshots preceding that ID and write under it, which makes retries idempotent.
    """

    output_mode = "append"
    needs_arrival_order = False

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def path(self, name: str) -> str:
        """Return a path under the job's output directory."""
        return posixpath.join(self.output, name)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at an interval ("5 minutes") or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", self.path("_checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available input and return the output."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def backfill(
        self, rows: DataFrame, arrival_col: str, min_batches: int = MIN_SPANS
    ) -> DataFrame:
        """Replay a static table in ``arrival_col`` order and return the output.

        Calling this again resumes an interrupted backfill and picks up newly added rows.
        """
        replay = Replay(
            rows,
            arrival_col,
            self.path("replay"),
            min_batches,
            self.needs_arrival_order,
        )
        replay.feed(self.start(replay.stream, every="0 seconds"))
        return self.read()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across multiple writes. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def upsert_state(table: KeyedTable, rows: DataFrame, batch_id: int) -> None:
    """Upsert the rows updated by a stateful query.

    Spark commits the state store as the rows are consumed, so a retried batch must still be
    evaluated even if the table already contains it.
    """
    if table.has_batch(batch_id):
        rows.write.format("noop").mode("append").save()
    else:
        table.upsert(rows, batch_id)
