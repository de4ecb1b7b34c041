"""Queries that run the streaming jobs to completion over a stored table.

Order-sensitive jobs replay the table in arrival order across several micro-batches.
The other jobs stream the table's files directly.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.bars import build_minute_prices
from candlewick.operators.messages import PRICED_FIELDS
from candlewick.plans.defaults import AS_OF
from candlewick.sources.scratch import new_scratch_path
from candlewick.sources.tables import read_table, read_tables, stream_table
from candlewick.streaming import candles, forecasts, panel, scores
from candlewick.streaming.base import StreamJob


def _backfill_from_ticks(job: StreamJob, data_dir: str) -> DataFrame:
    ticks = read_table(job.spark, data_dir, "trade_ticks")
    return job.backfill(ticks.select(*PRICED_FIELDS, "loaded_at"), "loaded_at")


def live_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each symbol's trade count, quantity, notional and mean notional from the feed."""
    job = panel.LiveTotals(spark, output or new_scratch_path(spark, "totals"))
    return job.catch_up(stream_table(spark, data_dir, "feed_messages"))


def live_last_trade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each symbol's latest trade from the feed, with its raw message."""
    job = panel.LiveLastTrade(spark, output or new_scratch_path(spark, "last-trades"))
    return job.catch_up(stream_table(spark, data_dir, "feed_messages"))


def live_tape(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one tape row for each trade message in the feed."""
    job = panel.LiveTape(spark, output or new_scratch_path(spark, "tape"))
    return job.catch_up(stream_table(spark, data_dir, "feed_messages"))


def live_ticks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each priced feed message as an up or down tick, in arrival order per symbol."""
    job = panel.LiveTickDirections(spark, output or new_scratch_path(spark, "ticks"))
    return job.backfill(read_table(spark, data_dir, "feed_messages"), "received_at")


def live_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each symbol's live dashboard metrics: totals, last price and tick direction."""
    job = panel.LiveDashboard(spark, output or new_scratch_path(spark, "panel"))
    return job.backfill(read_table(spark, data_dir, "feed_messages"), "received_at")


def live_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build minute candles from trades loaded within ten minutes of their trade time."""
    return _backfill_from_ticks(
        candles.LiveCandles(spark, output or new_scratch_path(spark, "candles")),
        data_dir,
    )


def late_candle_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update stored minute and hour candles with every trade, including late-arriving ones."""
    job = candles.CandleRefresh(
        spark, output or new_scratch_path(spark, "candle-refresh")
    )
    return _backfill_from_ticks(job, data_dir)


def live_dedupe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate a stream that contains replayed trades."""
    return _backfill_from_ticks(
        candles.LiveDeduplicator(spark, output or new_scratch_path(spark, "dedupe")),
        data_dir,
    )


def live_volume_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update stored minute volume bars from the raw table."""
    job = candles.LiveVolumeBars(
        spark, output or new_scratch_path(spark, "volume-bars")
    )
    return job.backfill(read_table(spark, data_dir, "raw_trades"), "loaded_at")


def live_forecast_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the errors of saved forecasts as trades arrive for the forecast minutes."""
    saved_forecasts = read_table(spark, data_dir, "guesses")
    job = scores.LiveForecastError(
        spark, output or new_scratch_path(spark, "scores"), lambda: saved_forecasts
    )
    return _backfill_from_ticks(job, data_dir)


def live_forecast_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh each symbol's ten-minute forecast whenever its latest candles change."""
    models = read_table(spark, data_dir, "models")
    output = output or new_scratch_path(spark, "forecasts")
    return _backfill_from_ticks(
        forecasts.LiveForecastRefresh(spark, output, lambda: models), data_dir
    )


def live_registry_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate a forecast from each model as it is saved, and score both new and saved forecasts."""
    events = scores.union_event_streams(
        *read_tables(spark, data_dir, "trade_ticks", "models", "guesses")
    )
    job = scores.LiveRegistryScoring(
        spark, output or new_scratch_path(spark, "registry-scores")
    )
    return job.backfill(events, "at")


def live_train_queue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Train a model and generate a forecast for each pending configuration as it is queued."""
    minute_prices = build_minute_prices(read_table(spark, data_dir, "trade_ticks"))
    output = output or new_scratch_path(spark, "queue")
    job = forecasts.LiveTrainQueue(spark, output, lambda: minute_prices, as_of)
    return job.backfill(read_table(spark, data_dir, "train_ops"), "created_at").select(
        *("config_id", "symbol", "status", "candles", "final_error", "model"),
        F.col("steps.close").alias("closes"),
    )
