"""Dashboard reports: recent candles and volumes, chart series, and 24-hour statistics."""

from collections.abc import Sequence
from datetime import datetime
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.clock import (
    DAY_MS,
    HOUR_MS,
    bucket_ms,
    epoch_ms,
    time_of_day,
    format_timestamp,
    timestamp_to_ms,
    ms_to_timestamp,
)
from candlewick.functions.columns import (
    all_not_null,
    alias_columns,
    collect_sorted_structs,
)
from candlewick.functions.numbers import (
    exact_notional,
    combine_notional,
    format_money,
    split_notional,
    to_quote,
)
from candlewick.operators import bars
from candlewick.operators.joins import union_by_name
from candlewick.operators.messages import filter_priced_ticks


class ChartConfig(NamedTuple):
    """A chart's lookback period and the number of most recent non-empty buckets it shows."""

    days: int
    buckets: int

    def cutoff_ms(self, as_of: datetime) -> int:
        """Return the earliest trade time included in the chart. There is no upper bound."""
        return epoch_ms(as_of) - self.days * DAY_MS


# One week of hourly buckets and one day of minute buckets.
CHART_CONFIGS = {
    "hour": ChartConfig(days=7, buckets=168),
    "minute": ChartConfig(days=1, buckets=1440),
}

DASHBOARD_SCHEMA = (
    "report string, symbol string, time timestamp_ntz, open double, high double, low double,"
    " close double, volume double, volumeprice double, totalprice double, trades bigint"
)


def _get_recent_bars(
    ticks: DataFrame, grain: str, measures: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return a chart's bars. The cutoff applies before bucketing, so the oldest may be partial."""
    config = CHART_CONFIGS[grain]
    recent_ticks = bars.filter_by_trade_time(ticks, config.cutoff_ms(as_of))
    return bars.get_latest_bars(
        bars.build_bars(recent_ticks, grain, measures), config.buckets
    )


def get_recent_candles(ticks: DataFrame, grain: str, as_of: datetime) -> DataFrame:
    """Return the hour or minute chart's candles, with ``position`` 1 for each symbol's latest."""
    recent_bars = _get_recent_bars(
        filter_priced_ticks(ticks), grain, bars.CANDLE_MEASURES, as_of
    )
    return recent_bars.select(
        "symbol", bars.start_time(), "position", *bars.candle_prices()
    )


def get_recent_volumes(ticks: DataFrame, grain: str, as_of: datetime) -> DataFrame:
    """Return the traded quantity and mean price per bucket of the hour or minute chart."""
    recent_bars = _get_recent_bars(
        bars.filter_with_symbol_and_time(ticks), grain, bars.VOLUME_MEASURES, as_of
    )
    return recent_bars.select(
        "symbol", bars.start_time(), "position", "volume", bars.mean_price()
    )


def get_recent_legacy_candles(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Return both charts' candles in the legacy convention, for comparison with old dashboards."""

    def build_chart_bars(grain: str, config: ChartConfig) -> DataFrame:
        recent_bars = bars.build_legacy_bars(
            bars.filter_by_trade_time(ticks, config.cutoff_ms(as_of)), grain
        )
        return bars.get_latest_bars(recent_bars, config.buckets).withColumn(
            "chart", F.lit(grain)
        )

    return union_by_name(starmap(build_chart_bars, CHART_CONFIGS.items())).select(
        "chart",
        "symbol",
        bars.start_time(),
        "position",
        "open",
        "high",
        "low",
        "close",
        "differs",
    )


def collect_chart_series(
    points: DataFrame, oldest_first: bool, **columns: Column
) -> DataFrame:
    """Collect each symbol's points into parallel arrays, bounded by the chart's bucket limit."""
    sorted_points = collect_sorted_structs(
        "time", *alias_columns(**columns), ascending=oldest_first
    ).alias("points")
    series = points.groupBy("symbol").agg(sorted_points)
    return series.select(
        "symbol", *(F.col("points")[name].alias(name) for name in columns)
    )


def build_candle_charts(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Build each symbol's hour and minute candle charts as parallel arrays, oldest first."""
    label_by_grain = {
        "hour": format_timestamp(F.col("time")),
        "minute": time_of_day(timestamp_to_ms(F.col("time"))),
    }
    return union_by_name(
        collect_chart_series(
            get_recent_candles(ticks, grain, as_of),
            oldest_first=True,
            labels=label_by_grain[grain],
            opens=F.col("open"),
            highs=F.col("high"),
            lows=F.col("low"),
            closes=F.col("close"),
        ).select(F.lit(grain).alias("chart"), "*")
        for grain in CHART_CONFIGS
    )


def build_volume_charts(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Build each symbol's hour and minute volume charts as parallel arrays, newest first."""
    return union_by_name(
        collect_chart_series(
            get_recent_volumes(ticks, grain, as_of),
            oldest_first=False,
            times=F.col("time"),
            volumes=F.col("volume"),
            mean_prices=F.col("volumeprice"),
        ).select(F.lit(grain).alias("chart"), "*")
        for grain in CHART_CONFIGS
    )


def compute_day_stats(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each symbol's 24-hour statistics. Display strings use exact sums, rounded once."""
    price = F.col("price")
    quantity = F.col("quantity")
    thousandths, remainder = split_notional(
        exact_notional(to_quote(price), to_quote(quantity))
    )
    recent_ticks = bars.filter_by_trade_time(
        bars.filter_with_symbol_and_time(ticks), epoch_ms(as_of) - DAY_MS
    )
    return recent_ticks.groupBy("symbol").agg(
        *alias_columns(
            volume=F.sum(quantity),
            minprice=F.min(price),
            maxprice=F.max(price),
            totalprice=F.sum(price * quantity),
            trades=F.count("*"),
            volume_text=format_money(F.sum(to_quote(quantity))),
            totalprice_text=format_money(
                combine_notional(F.sum(thousandths), F.sum(remainder))
            ),
            trades_text=format_money(F.count("*")),
        )
    )


def compute_rolling_day_stats(ticks: DataFrame) -> DataFrame:
    """Compute rolling 24-hour statistics as of each hour boundary.

    Trades are pre-aggregated into hourly bars, so only the bars are exploded into 24 windows each.
    """
    start_ms = F.col("start_ms")
    window_ends = F.explode(
        F.sequence(start_ms + HOUR_MS, start_ms + DAY_MS, F.lit(HOUR_MS))
    )
    hourly_bars = bars.build_bars(
        bars.filter_with_symbol_and_time(ticks),
        "hour",
        ["high", "low", *bars.VOLUME_MEASURES],
    )
    windowed_bars = hourly_bars.withColumn("end_ms", window_ends)
    return windowed_bars.groupBy(
        "symbol", ms_to_timestamp(F.col("end_ms")).alias("as_of")
    ).agg(
        *alias_columns(
            volume=F.sum("volume"),
            minprice=F.min("low"),
            maxprice=F.max("high"),
            totalprice=F.sum("dollar"),
            trades=F.sum("trades"),
        )
    )


def count_trades(ticks: DataFrame) -> DataFrame:
    """Count each symbol's trades per non-empty second and hour, sharing one scan and shuffle."""
    second_bars = bars.build_bars(
        bars.filter_with_symbol_and_time(ticks), "second", ["trades"]
    )
    return union_by_name(
        counts.select(
            F.lit(grain).alias("grain"), "symbol", bars.start_time(), "trades"
        )
        for grain, counts in (
            ("second", second_bars),
            ("hour", bars.roll_up(second_bars, "hour")),
        )
    )


def build_dashboard(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Build all five reports, labelled in ``report``, from one scan of the last week's trades.

    The scan produces partial hourly bars, split by candle eligibility and, within the last day, by
    minute. Each partial bar is then merged into its bucket in every report it contributes to.
    """
    day_cutoff_ms = CHART_CONFIGS["minute"].cutoff_ms(as_of)
    trade_ms = F.col("trade_ms")
    recent_ticks = bars.filter_by_trade_time(
        bars.filter_with_symbol_and_time(ticks), CHART_CONFIGS["hour"].cutoff_ms(as_of)
    )
    split_keys = alias_columns(
        minute_ms=F.when(
            bucket_ms(trade_ms, "second") >= day_cutoff_ms,
            bucket_ms(trade_ms, "minute"),
        ),
        in_candle=all_not_null("trade_id", "price"),
    )
    hour_ms = F.col("start_ms")
    minute_ms = F.col("minute_ms")
    in_candle = F.col("in_candle")
    bucket_by_report = {
        "candles_hour": F.when(in_candle, hour_ms),
        "candles_minute": F.when(in_candle, minute_ms),
        "volume_hour": hour_ms,
        "volume_minute": minute_ms,
        "day_stats": F.when(minute_ms.isNotNull(), day_cutoff_ms),
    }
    partial_bars = bars.build_partial_bars(
        recent_ticks, "hour", bars.ALL_MEASURES, split_keys
    )
    report_bars = bars.merge_into_series(partial_bars, "report", bucket_by_report)

    report = F.col("report")
    is_candle = report.startswith("candles")
    is_volume = report.startswith("volume")
    is_stats = report == "day_stats"
    is_hourly = report.endswith("hour")
    bucket_limit = F.when(is_hourly, CHART_CONFIGS["hour"].buckets).otherwise(
        CHART_CONFIGS["minute"].buckets
    )
    return bars.get_latest_bars(report_bars, bucket_limit, by=["report"]).select(
        report,
        "symbol",
        bars.start_time(),
        *alias_columns(
            open=F.when(is_candle, F.col("first.price")),
            high=F.when(~is_volume, F.col("high")),
            low=F.when(~is_volume, F.col("low")),
            close=F.when(is_candle, F.col("last.price")),
            volume=F.when(~is_candle, F.col("volume")),
            volumeprice=F.when(is_volume, bars.mean_price()),
            totalprice=F.when(is_stats, F.col("dollar")),
            trades=F.when(is_stats, F.col("trades")),
        ),
    )
