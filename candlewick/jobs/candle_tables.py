"""Materialized bar and candle tables, so that reports and training need not rescan trades."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import bars
from candlewick.operators.messages import filter_priced_ticks
from candlewick.sources.scratch import materialize
from candlewick.sources.store import Table

CANDLE_GRAINS = ("minute", "hour", "day")

_CANDLE_SCHEMA = "symbol string, time timestamp_ntz, open double, high double, low double, close double"


def get_candle_table(spark: SparkSession, output_dir: str, grain: str) -> Table:
    """Return the candle table for the given grain under ``output_dir``."""
    return Table(spark, posixpath.join(output_dir, f"candles_{grain}"), _CANDLE_SCHEMA)


def build_candle_tables(ticks: DataFrame, output_dir: str) -> None:
    """Overwrite the minute, hour and day tables and register them as ``candles_<grain>`` views.

    Trades are scanned once; hourly and daily candles are rolled up from the minute bars.
    """
    minute_bars = materialize(
        bars.build_bars(filter_priced_ticks(ticks), "minute", bars.CANDLE_MEASURES)
    )
    for grain in CANDLE_GRAINS:
        grain_bars = (
            minute_bars if grain == "minute" else bars.roll_up(minute_bars, grain)
        )
        table = get_candle_table(ticks.sparkSession, output_dir, grain)
        table.replace(
            grain_bars.select("symbol", bars.start_time(), *bars.candle_prices())
        )
        table.read().createOrReplaceTempView(f"candles_{grain}")


def write_minute_bars(ticks: DataFrame, path: str) -> Table:
    """Overwrite a table of minute bars with all measures needed to roll up to coarser grains."""
    table = Table(ticks.sparkSession, path, bars.bar_schema(bars.ALL_MEASURES))
    table.replace(bars.build_bars(filter_priced_ticks(ticks), "minute"))
    return table


def roll_up_minute_bars(
    minute_bars: DataFrame, grains: tuple[str, ...] = ("hour", "day")
) -> DataFrame:
    """Aggregate stored minute bars into prices and volumes per grain, symbol and bucket."""
    return bars.roll_up_to_grains(minute_bars, grains).select(
        *("grain", "symbol", bars.start_time(), *bars.candle_prices()),
        *("volume", "dollar", bars.mean_price(), "trades"),
    )
