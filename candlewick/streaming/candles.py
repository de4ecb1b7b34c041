"""Streaming jobs that incrementally aggregate ticks into bars and deduplicate trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.clock import (
    SECOND_MS,
    bucket_ms,
    to_date,
    timestamp_to_ms,
    ms_to_timestamp,
)
from candlewick.operators import bars
from candlewick.operators.messages import (
    PRICED_FIELDS,
    parse_payloads,
    filter_priced_ticks,
)
from candlewick.session import changed_settings
from candlewick.sources.scratch import materialize
from candlewick.sources.store import COMPACTION_INTERVAL, KeyedTable, Table
from candlewick.streaming.base import StreamJob, upsert_state

# Trades normally arrive within seven minutes.
ALLOWED_LATENESS_SECONDS = 600


class BarTable:
    """A date-partitioned table of bars that merges in new trades, however late they arrive.

    The table is the only state. Nothing is held in memory for late trades, and each batch reads
    only the affected date partitions.
    """

    def __init__(self, spark: SparkSession, path: str, measures: Sequence[str]):
        self.table = KeyedTable(
            spark,
            path,
            f"grain string, {bars.bar_schema(measures)}, date date",
            key=["start_ms", "symbol", "grain"],
            partition_by=["date"],
        )

    def absorb(self, new_bars_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge new bars by grain, symbol and start time. Return the input with a ``date`` column."""
        incoming_df = materialize(
            new_bars_df.withColumn("date", to_date(F.col("start_ms")))
        )
        existing_df = self.table.lookup(incoming_df, before=batch_id)
        self.table.upsert(
            bars.merge_bars(incoming_df.unionByName(existing_df), by=["grain", "date"]),
            batch_id,
        )
        return incoming_df

    def read(self) -> DataFrame:
        """Return the current bars."""
        return self.table.read()


class CandleRefresh(StreamJob):
    """Maintains exact candles by applying every trade, regardless of how late it arrives."""

    _MEASURES = (*bars.CANDLE_MEASURES, "trades", "last_loaded_at")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        grains: Sequence[str] = ("minute", "hour"),
    ):
        super().__init__(spark, output)
        self.grains = grains
        self.bars = BarTable(spark, self.path("candles"), self._MEASURES)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_priced_ticks(stream_df).select(*PRICED_FIELDS, "loaded_at")

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        minute_bars_df = bars.build_partial_bars(rows, "minute", self._MEASURES)
        self.bars.absorb(bars.roll_up_to_grains(minute_bars_df, self.grains), batch_id)

    def read(self) -> DataFrame:
        return self.bars.read().select(
            "grain",
            "symbol",
            bars.start_time(),
            *bars.candle_prices(),
            "trades",
            "last_loaded_at",
        )


class LiveVolumeBars(StreamJob):
    """Maintains exact per-minute volume, mean price and trade count from a stream of raw rows."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.bars = BarTable(spark, self.path("volume_bars"), bars.VOLUME_MEASURES)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        fields = ("symbol", "trade_ms", "price", "quantity")
        return bars.filter_with_symbol_and_time(
            parse_payloads(stream_df, fields)
        ).select(*fields)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        minute_bars_df = bars.build_bars(rows, "minute", bars.VOLUME_MEASURES)
        self.bars.absorb(minute_bars_df.withColumn("grain", F.lit("minute")), batch_id)

    def read(self) -> DataFrame:
        columns = ("symbol", bars.start_time(), "volume", bars.mean_price(), "trades")
        return self.bars.read().select(*columns)


class LiveCandles(StreamJob):
    """Builds minute candles with bounded state, dropping trades beyond the allowed lateness.

    Ticks must arrive in ``loaded_at`` order. Lateness is computed per row from that column, so the
    result is independent of micro-batch boundaries and the watermark only evicts state. The
    watermark tracks the earlier of trade time and arrival time; otherwise, one future-dated trade
    would close every open candle. Such a trade is aggregated into a partial candle keyed by its
    arrival minute, and ``read`` merges the partial candles.
    """

    output_mode = "update"
    needs_arrival_order = True
    _MEASURES = (*bars.CANDLE_MEASURES, "trades")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    ):
        super().__init__(spark, output)
        self.lateness_seconds = lateness_seconds
        self.parts = KeyedTable(
            spark,
            self.path("candles"),
            f"{bars.bar_schema(self._MEASURES)}, seen_ms bigint, id_stretch bigint,"
            " odd_price double, date date",
            key=["start_ms", "symbol", "seen_ms", "id_stretch", "odd_price"],
            partition_by=["date"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        trade_second_ms = bucket_ms(F.col("trade_ms"), "second")
        loaded_at = F.col("loaded_at")
        deadline = ms_to_timestamp(trade_second_ms + self.lateness_seconds * SECOND_MS)
        on_time_df = filter_priced_ticks(stream_df).filter(loaded_at <= deadline)
        timestamped_df = on_time_df.withColumn(
            "seen_at",
            F.timestamp_millis(F.least(trade_second_ms, timestamp_to_ms(loaded_at))),
        )
        watermarked_df = timestamped_df.withWatermark(
            "seen_at", f"{self.lateness_seconds} seconds"
        )
        minute_window = F.window("seen_at", "1 minute")
        partial_bars_df = bars.build_partial_bars(
            watermarked_df, "minute", self._MEASURES, by=[minute_window]
        )
        return partial_bars_df.withColumn(
            "seen_ms", F.unix_millis("window.start")
        ).drop("window")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # No-data micro-batches would evict state slightly sooner, but each costs a full commit.
        # The query copies the session config at startup, so a temporary override is enough.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        with changed_settings(stream_df.sparkSession, settings):
            return super().start(stream_df, every)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        upsert_state(
            self.parts, rows.withColumn("date", to_date(F.col("start_ms"))), batch_id
        )

    def read(self) -> DataFrame:
        candles_df = bars.merge_bars(self.parts.read())
        return candles_df.select(
            "symbol", bars.start_time(), *bars.candle_prices(), "trades"
        )


class LiveDeduplicator(StreamJob):
    """Deduplicates trades, regardless of how late a duplicate arrives.

    The output table serves as the deduplication state, so no state store has to hold every trade.
    Duplicates share the original's trade time, so only the batch's time range on each date is
    scanned.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.trades = Table(
            spark,
            self.path("trades"),
            "symbol string, trade_id bigint, trade_ms bigint, price double, trade_date date",
            partition_by=["trade_date"],
            fold_every=COMPACTION_INTERVAL,
            sort_by=["trade_ms"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_priced_ticks(stream_df).select(
            *PRICED_FIELDS, to_date(F.col("trade_ms")).alias("trade_date")
        )

    def stored_around(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read stored trades in ``df``'s time range for each date. Both bounds are pushed down."""
        time_ranges = (
            df.groupBy("trade_date").agg(F.min("trade_ms"), F.max("trade_ms")).collect()
        )
        time_filter = " OR ".join(
            f"trade_ms BETWEEN {min_ms} AND {max_ms}"
            for _, min_ms, max_ms in time_ranges
        )
        date_filter = F.col("trade_date").isin(
            [time_range.trade_date for time_range in time_ranges]
        )
        return (
            self.trades.read(before).filter(date_filter).filter(time_filter or "false")
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        existing_df = self.stored_around(rows, before=batch_id)
        # Trade time is the first join key because it sorts fastest. Finding duplicates with a semi
        # join first lets Spark broadcast a small batch and avoid shuffling the stored trades.
        join_keys = ["trade_ms", "trade_id", "symbol", "price", "trade_date"]
        incoming_df = rows.select(*join_keys).distinct()
        duplicates_df = existing_df.join(incoming_df, join_keys, "left_semi")
        self.trades.append(
            incoming_df.join(duplicates_df, join_keys, "left_anti"), batch_id
        )

    def read(self) -> DataFrame:
        return self.trades.read().select(*PRICED_FIELDS)
