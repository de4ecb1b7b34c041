"""Candle, volume, dashboard and tape queries over the trade history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlewick.jobs import candle_tables, exports
from candlewick.operators import bars, reports, tape
from candlewick.plans.defaults import AS_OF
from candlewick.sources.scratch import new_scratch_path
from candlewick.sources.tables import read_table


def candles_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's minute candles over the full history."""
    return bars.candles(read_table(spark, data_dir, "trade_ticks"), "minute")


def candles_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's hourly candles over the full history."""
    return bars.candles(read_table(spark, data_dir, "trade_ticks"), "hour")


def candles_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily (UTC) candles over the full history."""
    return bars.candles(read_table(spark, data_dir, "trade_ticks"), "day")


def candles_as_written(
    spark: SparkSession, data_dir: str, grain: str = "minute"
) -> DataFrame:
    """Return candles in the legacy convention, flagging those that differ from standard candles."""
    return bars.build_legacy_candles(read_table(spark, data_dir, "trade_ticks"), grain)


def recent_candles_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each symbol's hourly candles for the last seven days."""
    return reports.get_recent_candles(
        read_table(spark, data_dir, "trade_ticks"), "hour", as_of
    )


def recent_candles_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each symbol's minute candles for the last 24 hours."""
    return reports.get_recent_candles(
        read_table(spark, data_dir, "trade_ticks"), "minute", as_of
    )


def recent_candles_as_written(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the dashboard's hour and minute candles in the legacy convention."""
    return reports.get_recent_legacy_candles(
        read_table(spark, data_dir, "trade_ticks"), as_of
    )


def regroup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hourly candles on all columns, to check that each hour appears only once."""
    return bars.deduplicate_candles(candles_hour(spark, data_dir))


def candles_between(
    spark: SparkSession,
    data_dir: str,
    first: datetime = datetime(2024, 3, 10, 2, 15),
    last: datetime = datetime(2024, 3, 10, 23, 45),
) -> DataFrame:
    """Return the minute candles that start between ``first`` and ``last``, inclusive."""
    return bars.get_candles_between(
        read_table(spark, data_dir, "trade_ticks"), "minute", first, last
    )


def candle_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute candle's body and direction (up, down or flat)."""
    return bars.compute_candle_bodies(candles_minute(spark, data_dir))


def bar_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write minute bars, then roll them up to hour and day bars without rereading the trades."""
    ticks = read_table(spark, data_dir, "trade_ticks")
    minute_table = candle_tables.write_minute_bars(
        ticks, output or new_scratch_path(spark, "minute-bars")
    )
    return candle_tables.roll_up_minute_bars(minute_table.read())


def volume_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each symbol's volume and mean price per minute for the last 24 hours."""
    return reports.get_recent_volumes(
        read_table(spark, data_dir, "trade_ticks"), "minute", as_of
    )


def volume_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each symbol's volume and mean price per hour for the last seven days."""
    return reports.get_recent_volumes(
        read_table(spark, data_dir, "trade_ticks"), "hour", as_of
    )


def candle_chart_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each symbol's hour and minute candle charts as parallel arrays, oldest first."""
    return reports.build_candle_charts(
        read_table(spark, data_dir, "trade_ticks"), as_of
    )


def volume_chart_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each symbol's hour and minute volume charts as parallel arrays, newest first."""
    return reports.build_volume_charts(
        read_table(spark, data_dir, "trade_ticks"), as_of
    )


def day_stats(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute each symbol's volume, price range, turnover and trade count for the last 24 hours."""
    return reports.compute_day_stats(read_table(spark, data_dir, "trade_ticks"), as_of)


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour statistics as of each hour boundary in the history."""
    return reports.compute_rolling_day_stats(read_table(spark, data_dir, "trade_ticks"))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write all five dashboard reports as JSON from one scan, and read them back."""
    ticks = read_table(spark, data_dir, "trade_ticks")
    return exports.refresh_dashboard(
        ticks, output or new_scratch_path(spark, "dashboard"), as_of
    ).read()


def trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's trades per second and per hour."""
    return reports.count_trades(read_table(spark, data_dir, "trade_ticks"))


def trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's full trade tape, ranked newest first, with time of day and notional."""
    return tape.build_trade_tape(read_table(spark, data_dir, "trade_ticks"))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's running totals after every trade in the history."""
    return tape.compute_running_totals(read_table(spark, data_dir, "trade_ticks"))


def tick_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trade in the history as an up or down tick."""
    return tape.compute_tick_directions(read_table(spark, data_dir, "trade_ticks"))
