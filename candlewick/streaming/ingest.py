"""Market data ingestion: from the feed to landing files, the raw table and typed trades."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.clock import timestamp_literal, to_date, utc_now
from candlewick.functions.columns import all_not_null
from candlewick.operators import messages
from candlewick.sources import landing
from candlewick.sources.store import Table
from candlewick.sources.tables import SCHEMAS
from candlewick.streaming.base import StreamJob, cached
from candlewick.streaming.candles import CandleRefresh

_TRADES_SCHEMA = (
    "seller_order_id bigint, buyer_order_id bigint, event_type string, market_maker boolean,"
    " price double, quantity double, dollar double, symbol string, trade_id bigint,"
    " event_time timestamp_ntz, trade_time timestamp_ntz,"
    " trade_ms bigint, loaded_at timestamp_ntz, trade_date date"
)


class Collector(StreamJob):
    """Writes feed messages to landing files as records, and quarantines non-JSON messages."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        landing_folder: str | None = None,
        file_bytes: int = landing.FLUSH_BYTES,
    ):
        super().__init__(spark, output)
        self.landing_folder = landing_folder or self.path("landing")
        self.file_bytes = file_bytes
        self.set_aside = Table(spark, self.path("set_aside"), SCHEMAS["feed_messages"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("is_json", messages.is_json(F.col("message")))

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            record = messages.to_record(F.col("message"))
            records_df = rows.filter("is_json").withColumn("record", record)
            landing.land_records(
                records_df, self.landing_folder, batch_id, self.file_bytes
            )
            self.set_aside.append(rows.filter("NOT is_json"), batch_id)

    def read(self) -> DataFrame:
        return landing.read_collected(self.spark, self.landing_folder)


class Loader(StreamJob):
    """Appends records from landing files to the raw table, and quarantines malformed payloads.

    Accepts either stream from ``sources.landing``. Undelimited file bodies are split first.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"{SCHEMAS['raw_trades']}, file_name string"
        self.raw = Table(spark, self.path("raw_trades"), schema)
        self.quarantine = Table(spark, self.path("quarantine"), schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        payloads_df = (
            messages.split_file_bodies(stream_df)
            if "body" in stream_df.columns
            else stream_df
        )
        payload = F.col("payload")
        is_record = messages.is_record(payload).alias("is_record")
        return payloads_df.filter(payload != "").select("file_name", payload, is_record)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            timestamped_df = rows.withColumn("loaded_at", timestamp_literal(utc_now()))
            self.raw.append(timestamped_df.filter("is_record"), batch_id)
            self.quarantine.append(timestamped_df.filter("NOT is_record"), batch_id)

    def read(self) -> DataFrame:
        return self.raw.read()

    def load(self, landing_folder: str) -> DataFrame:
        """Load new undelimited files from ``landing_folder`` and return the raw table."""
        return self.catch_up(landing.stream_delivered(self.spark, landing_folder))


class TradeStore(StreamJob):
    """Parses raw rows into a typed table partitioned by trade date, and quarantines invalid rows.

    The table has the columns of the trades view and can be used wherever ticks are expected.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.trades = Table(
            spark, self.path("trades"), _TRADES_SCHEMA, partition_by=["trade_date"]
        )
        self.quarantine = Table(
            spark, self.path("quarantine"), f"{SCHEMAS['raw_trades']}, reason string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_invalid = ~all_not_null(*messages.PRICED_FIELDS)
        return messages.parse_payloads(stream_df).select(
            *messages.MESSAGE_FIELDS,
            "loaded_at",
            F.when(is_invalid, messages.payload_rejection_reason()).alias("reason"),
            F.when(is_invalid, F.col("payload")).alias("payload"),
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            valid_df = messages.with_trade_columns(rows.filter("reason IS NULL"))
            trades_df = valid_df.withColumn("trade_date", to_date(F.col("trade_ms")))
            # Shuffle only late trades, so tasks don't each write a small file to every old partition.
            is_late = ~F.col("trade_date").eqNullSafe(F.col("loaded_at").cast("date"))
            late_df = trades_df.filter(is_late).hint("rebalance", "trade_date")
            self.trades.append(trades_df.filter(~is_late).union(late_df), batch_id)
            self.quarantine.append(rows.filter("reason IS NOT NULL"), batch_id)

    def read(self) -> DataFrame:
        return self.trades.read()


class MarketDataPipeline:
    """Chains the collector, loader and minute candle jobs via files so each resumes independently."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.collector = Collector(spark, posixpath.join(output, "collector"))
        self.loader = Loader(spark, posixpath.join(output, "loader"))
        self.candles = CandleRefresh(
            spark, posixpath.join(output, "candles"), grains=["minute"]
        )

    def _stages(self, feed_df: DataFrame) -> list[tuple[StreamJob, DataFrame]]:
        landed_df = landing.stream_collected(self.spark, self.collector.landing_folder)
        ticks_df = messages.parse_payloads(
            self.loader.raw.stream(), messages.PRICED_FIELDS
        )
        return [
            (self.collector, feed_df),
            (self.loader, landed_df),
            (self.candles, ticks_df),
        ]

    def start(
        self,
        feed_df: DataFrame,
        flush_interval: str = f"{landing.FLUSH_SECONDS} seconds",
        poll_interval: str = "5 seconds",
    ) -> list[StreamingQuery]:
        """Start all stages concurrently. Downstream stages poll frequently to keep latency low."""
        return [
            job.start(
                stream_df, flush_interval if job is self.collector else poll_interval
            )
            for job, stream_df in self._stages(feed_df)
        ]

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Run all currently available feed data through every stage and return the candles."""
        for job, stream_df in self._stages(feed_df):
            job.start(stream_df).awaitTermination()
        return self.candles.read()
