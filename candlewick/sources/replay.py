"""Replay a stored table as a stream in arrival order, to backfill a streaming job."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.clock import timestamp_to_ms
from candlewick.sources.folders import Folder, parse_name_numbers
from candlewick.sources.scratch import materialize
from candlewick.sources.tables import UNLIMITED_FILE_AGE

# Split a table into at least three time spans, or more if the average span would exceed this size.
MIN_SPANS = 3
SPAN_ROWS_PER_CORE = 4_000_000


class Replay:
    """Partition rows into equal time spans by ``arrival_col`` and stream them one span at a time.

    Each span is a folder of as many files as needed, written without a shuffle. Rows are unchanged,
    and those with the same arrival time share a span. As in any micro-batch, a span is unordered.

    Reusing a ``replay_dir`` resumes the previous replay, then appends any rows added to the table
    since. If ``in_order`` is set, the new rows must have arrived after all previously staged rows.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival_col: str,
        replay_dir: str,
        min_spans: int = MIN_SPANS,
        in_order: bool = False,
    ):
        spark = df.sparkSession
        self._folder = Folder(spark, replay_dir)
        released_folder = Folder(spark, self._folder.child("released"))
        released_folder.create()
        reader = spark.readStream.schema(df.schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        self.stream: DataFrame = reader.parquet(
            released_folder.uri, recursiveFileLookup=True
        )

        if staged_dirs := self._cuts():
            paths = [released_folder.uri, *map(self._folder.child, staged_dirs)]
            existing_df = spark.read.schema(df.schema).parquet(
                *paths, recursiveFileLookup=True
            )
            df = materialize(df.exceptAll(existing_df))
            is_late = F.col(arrival_col) <= existing_df.agg(F.max(arrival_col)).scalar()
            if in_order and not df.filter(is_late).isEmpty():
                raise ValueError(
                    "rows were added before those replayed; use a new output folder"
                )
        self._cut(df, arrival_col, min_spans, f"held-{len(staged_dirs)}")
        self._spans = [
            (staged_dir, span)
            for staged_dir in self._cuts()
            for (span,) in parse_name_numbers(self._folder.names(staged_dir), "span={}")
        ]

    def _cuts(self) -> list[str]:
        return [
            f"held-{index}"
            for (index,) in parse_name_numbers(self._folder.names(), "held-{}")
        ]

    def _cut(self, df: DataFrame, arrival_col: str, min_spans: int, name: str) -> None:
        stats = df.agg(
            F.count("*"),
            timestamp_to_ms(F.min(arrival_col)),
            timestamp_to_ms(F.max(arrival_col)),
        ).first()
        row_count, min_ms, max_ms = stats
        if not row_count:
            return
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_spans = max(min_spans, math.ceil(row_count / (SPAN_ROWS_PER_CORE * cores)))
        span = F.floor(
            (timestamp_to_ms(F.col(arrival_col)) - min_ms)
            / ((max_ms - min_ms) // num_spans + 1)
        )
        with self._folder.publishing(name) as staging_name:
            df.withColumn("span", span).write.parquet(
                self._folder.child(staging_name), partitionBy="span"
            )

    def release(self) -> bool:
        """Move the next span into the stream's source folder. Return False if none remain."""
        if not self._spans:
            return False
        staged_dir, span = self._spans.pop(0)
        self._folder.move(f"{staged_dir}/span={span}", f"released/{staged_dir}-{span}")
        return True

    def feed(self, query: StreamingQuery) -> None:
        """Process each span as one micro-batch of a running query, then stop the query."""
        try:
            query.processAllAvailable()
            while self.release():
                query.processAllAvailable()
        finally:
            query.stop()
