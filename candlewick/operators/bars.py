"""Aggregation of ticks into bars and OHLC candles.

*Ticks* are rows with ``symbol``, ``trade_id``, ``trade_ms``, ``price`` and ``quantity``. A *bar*
is a mergeable aggregate of one symbol's ticks in the time bucket starting at ``start_ms``. Because
partial bars can be merged, trades can be pre-aggregated before a shuffle, minutes can be rolled up
to hours, and late-arriving trades can update a stored bar. A *candle* is a bar's OHLC prices.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.clock import (
    GRAIN_MS,
    MINUTE_MS,
    ROUNDING_MS,
    SECOND_MS,
    bucket_ms,
    epoch_ms,
    floor_ms,
    to_date,
    ms_to_timestamp,
)
from candlewick.functions.columns import all_not_null, alias_columns
from candlewick.functions.numbers import QUOTE_SCALE_FACTOR
from candlewick.operators.joins import cache_join_side, union_by_name
from candlewick.operators.messages import filter_priced_ticks
from candlewick.sources.scratch import materialize

# Sort key for selecting the open and close: trade id gives the true order, and price breaks ties.
_TRADE_SCHEMA = "struct<trade_id: bigint, price: double>"

# Maps each measure to its data type and the aggregate function that merges it.
_MEASURES = {
    "first": (_TRADE_SCHEMA, F.min),
    "last": (_TRADE_SCHEMA, F.max),
    "high": ("double", F.max),
    "low": ("double", F.min),
    "volume": ("double", F.sum),
    "dollar": ("double", F.sum),
    "price_sum": ("double", F.sum),
    "price_count": ("bigint", F.sum),
    "trades": ("bigint", F.sum),
    "first_loaded_at": ("timestamp_ntz", F.min),
    "last_loaded_at": ("timestamp_ntz", F.max),
}
CANDLE_MEASURES = ("first", "last", "high", "low")
VOLUME_MEASURES = ("volume", "dollar", "price_sum", "price_count", "trades")
ALL_MEASURES = CANDLE_MEASURES + VOLUME_MEASURES

# A trade's rank within its id block is packed into a long: 16 id bits, then 47 price bits.
_ID_BITS = 16
_PRICE_BITS = 47
# The legacy rank uses six of the id bits to store the second within the minute.
_LEGACY_ID_BITS = 10

# Lookback windows for the latest candles, as multiples of the requested time span. The remaining
# history is scanned only if these windows contain too few candles.
_LOOKBACK_FACTORS = (4, 128)


def trade_id_block() -> Column:
    """Return the index of the block of 65,536 consecutive ids that contains the trade."""
    return F.shiftright("trade_id", _ID_BITS)


def bar_schema(measures: Sequence[str]) -> str:
    """Return the DDL schema of a stored bar with the given measures."""
    columns = [f"{name} {_MEASURES[name][0]}" for name in measures]
    return ", ".join(["symbol string", "start_ms bigint", *columns])


def filter_with_symbol_and_time(ticks: DataFrame) -> DataFrame:
    """Keep rows with a non-null symbol and trade time, which suffice for volumes and counts."""
    return ticks.filter(all_not_null("symbol", "trade_ms"))


def _with_packed_rank(ticks: DataFrame) -> DataFrame:
    """Losslessly encode each trade id and price as ``id_stretch``, ``odd_price`` and ``rank``.

    A price that is not a whole number of quote units, or that overflows the price bits, is stored
    in ``odd_price`` instead of being packed into the rank.
    """
    price = F.col("price")
    quote_units = F.rint(price * QUOTE_SCALE_FACTOR)
    is_packable = quote_units.between(0, 2**_PRICE_BITS - 1) & (
        quote_units / QUOTE_SCALE_FACTOR == price
    )
    id_part = F.shiftleft(F.col("trade_id").bitwiseAND(2**_ID_BITS - 1), _PRICE_BITS)
    return ticks.withColumns(
        {
            "id_stretch": trade_id_block(),
            "odd_price": F.when(is_packable, 0.0).otherwise(price),
            "rank": id_part
            + F.when(is_packable, quote_units.cast("bigint")).otherwise(0),
        }
    )


def _unpack_trade(rank: Column) -> Column:
    trade_id = F.shiftleft("id_stretch", _ID_BITS) + F.shiftright(rank, _PRICE_BITS)
    price = (
        F.col("odd_price") + rank.bitwiseAND(2**_PRICE_BITS - 1) / QUOTE_SCALE_FACTOR
    )
    return F.struct(*alias_columns(trade_id=trade_id, price=price))


def build_partial_bars(
    ticks: DataFrame,
    grain: str,
    measures: Sequence[str],
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Pre-aggregate ticks into one or more partial bars per symbol, bucket and ``by`` columns.

    The first trade is the minimum of (id, price), but the minimum of a struct forces a sort-based
    aggregate. The minimum of a long uses a hash aggregate and is over twice as fast, so bars that
    need the ``first`` or ``last`` trade use the packed rank and are also grouped by ``id_stretch``
    and ``odd_price``.
    """
    agg_exprs = {
        "first": F.min("rank"),
        "last": F.max("rank"),
        "high": F.max("price"),
        "low": F.min("price"),
        "volume": F.sum("quantity"),
        "dollar": F.sum(F.col("price") * F.col("quantity")),
        "price_sum": F.sum("price"),
        "price_count": F.count("price"),
        "trades": F.count("*"),
        "first_loaded_at": F.min("loaded_at"),
        "last_loaded_at": F.max("loaded_at"),
    }
    group_keys = [bucket_ms(F.col("trade_ms"), grain).alias("start_ms"), "symbol", *by]
    packed_measures = [name for name in ("first", "last") if name in measures]
    if packed_measures:
        ticks = _with_packed_rank(ticks)
        group_keys = [*group_keys, "id_stretch", "odd_price"]
    partial_bars = ticks.groupBy(*group_keys).agg(
        *(agg_exprs[name].alias(name) for name in measures)
    )
    return partial_bars.withColumns(
        {name: _unpack_trade(F.col(name)) for name in packed_measures}
    )


def merge_bars(partial_bars: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Merge bars with the same symbol, start time and ``by`` columns."""
    agg_exprs = [
        _MEASURES[name][1](name).alias(name)
        for name in partial_bars.columns
        if name in _MEASURES
    ]
    return partial_bars.groupBy("start_ms", "symbol", *by).agg(*agg_exprs)


def build_bars(
    ticks: DataFrame, grain: str, measures: Sequence[str] = ALL_MEASURES
) -> DataFrame:
    """Aggregate ticks into one bar per symbol and non-empty bucket."""
    partial_bars = build_partial_bars(ticks, grain, measures)
    return (
        merge_bars(partial_bars)
        if "id_stretch" in partial_bars.columns
        else partial_bars
    )


def roll_up(bars: DataFrame, grain: str) -> DataFrame:
    """Roll bars up to a coarser grain."""
    return merge_bars(bars.withColumn("start_ms", floor_ms(F.col("start_ms"), grain)))


def merge_into_series(
    bars: DataFrame, label_col: str, series_starts: Mapping[str, Column]
) -> DataFrame:
    """Merge bars into several named series in one pass, with the series name in ``label_col``.

    ``series_starts`` maps each series to a bar's new start time. Null excludes the bar from it.
    """
    start_map = F.create_map(
        *(expr for name in series_starts for expr in (F.lit(name), series_starts[name]))
    )
    other_cols = [name for name in bars.columns if name != "start_ms"]
    exploded_bars = bars.select(
        *other_cols, F.explode(start_map).alias(label_col, "start_ms")
    )
    return merge_bars(exploded_bars.filter(all_not_null("start_ms")), by=[label_col])


def roll_up_to_grains(bars: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Roll bars up to several grains in one pass, labeled by the ``grain`` column."""
    series_starts = {grain: floor_ms(F.col("start_ms"), grain) for grain in grains}
    return merge_into_series(bars, "grain", series_starts)


def start_time() -> Column:
    """Return a bar's start as a timestamp column named ``time``."""
    return ms_to_timestamp(F.col("start_ms")).alias("time")


def candle_prices() -> list[Column]:
    """Return a bar's ``open``, ``high``, ``low`` and ``close`` columns."""
    return alias_columns(
        open=F.col("first.price"),
        high=F.col("high"),
        low=F.col("low"),
        close=F.col("last.price"),
    )


def mean_price() -> Column:
    """Return a bar's mean price as ``volumeprice``. Despite the name, it is not volume-weighted."""
    return F.try_divide("price_sum", "price_count").alias("volumeprice")


def candles(ticks: DataFrame, grain: str) -> DataFrame:
    """Build candles in the user-facing schema: ``symbol, time, open, high, low, close``."""
    bars = build_bars(filter_priced_ticks(ticks), grain, CANDLE_MEASURES)
    return bars.select("symbol", start_time(), *candle_prices())


def select_bar_prices(bars: DataFrame) -> DataFrame:
    """Select the columns used for training and scoring: ``symbol``, ``start_ms`` and OHLC."""
    return bars.select("symbol", "start_ms", *candle_prices())


def build_minute_prices(ticks: DataFrame) -> DataFrame:
    """Build one-minute OHLC prices from ticks. Use stored minute bars to avoid this scan."""
    return select_bar_prices(
        build_bars(filter_priced_ticks(ticks), "minute", CANDLE_MEASURES)
    )


def get_latest_minute_prices(
    ticks: DataFrame, symbols: DataFrame, num_candles: int, as_of: datetime
) -> DataFrame:
    """Return minute prices that include each symbol's latest ``num_candles``, regardless of age.

    Recent trades are read first. Older trades are read only for symbols that need more candles.
    """
    pending_symbols = symbols.select("symbol").distinct()
    price_dfs = []
    remaining_ticks = ticks
    for lookback_factor in _LOOKBACK_FACTORS:
        pending_symbols = cache_join_side(pending_symbols)
        from_ms = (
            epoch_ms(as_of) // MINUTE_MS - lookback_factor * num_candles
        ) * MINUTE_MS
        recent_ticks = filter_by_trade_time(remaining_ticks, from_ms).join(
            pending_symbols, "symbol", "left_semi"
        )
        price_dfs.append(materialize(build_minute_prices(recent_ticks)))
        complete_symbols = (
            union_by_name(price_dfs)
            .groupBy("symbol")
            .count()
            .filter(F.col("count") >= num_candles)
        )
        pending_symbols = pending_symbols.join(complete_symbols, "symbol", "left_anti")
        remaining_ticks = ticks.filter(F.col("trade_ms") < from_ms - ROUNDING_MS)
        if pending_symbols.isEmpty():
            return union_by_name(price_dfs)
    return union_by_name(
        [
            *price_dfs,
            build_minute_prices(
                remaining_ticks.join(
                    cache_join_side(pending_symbols), "symbol", "left_semi"
                )
            ),
        ]
    )


def _build_legacy_partial_bars(ticks: DataFrame) -> DataFrame:
    """Hash-aggregate ticks into partial minute bars, tracking standard and legacy open/close."""
    minute_ms = bucket_ms(F.col("trade_ms"), "minute")
    id_mask = 2**_LEGACY_ID_BITS - 1
    second = F.call_function(
        "div", F.col("trade_ms") + ROUNDING_MS - minute_ms, F.lit(SECOND_MS)
    )
    rank_prefix = F.shiftleft(second, _LEGACY_ID_BITS) + F.bitwise_not(
        "trade_id"
    ).bitwiseAND(id_mask)
    legacy_rank = F.shiftleft(rank_prefix, _PRICE_BITS) + F.col("rank").bitwiseAND(
        2**_PRICE_BITS - 1
    )
    group_keys = alias_columns(
        minute_ms=minute_ms, falling_ids=-F.shiftright("trade_id", _LEGACY_ID_BITS)
    )

    def unpack_legacy_trade(rank: Column) -> Column:
        sort_keys = alias_columns(
            second=F.shiftright(rank, _PRICE_BITS + _LEGACY_ID_BITS)
        )
        sort_keys += ["falling_ids", F.shiftright(rank, _PRICE_BITS).alias("place")]
        return F.struct(
            "minute_ms", *sort_keys, _unpack_trade(rank)["price"].alias("price")
        )

    agg_exprs = alias_columns(high=F.max("price"), low=F.min("price"))
    agg_exprs += alias_columns(first=F.min("rank"), last=F.max("rank"))
    agg_exprs += alias_columns(open=F.max(legacy_rank), close=F.min(legacy_rank))
    partial_bars = (
        _with_packed_rank(ticks)
        .groupBy(*group_keys, "symbol", "id_stretch", "odd_price")
        .agg(*agg_exprs)
    )
    return partial_bars.withColumns(
        {name: _unpack_trade(F.col(name)) for name in ("first", "last")}
        | {name: unpack_legacy_trade(F.col(name)) for name in ("open", "close")}
    )


def build_legacy_bars(ticks: DataFrame, grain: str) -> DataFrame:
    """Build candles keyed by ``start_ms`` using the legacy convention, which swaps open and close.

    The legacy open is the lowest-id trade in the bucket's last second, and the close is the
    highest-id trade in its first second. ``differs`` flags a mismatch with the standard candle.
    """
    legacy_open = F.max("open")["price"]
    legacy_close = F.min("close")["price"]
    differs = (legacy_open != F.min("first")["price"]) | (
        legacy_close != F.max("last")["price"]
    )
    prices = alias_columns(
        open=legacy_open, high=F.max("high"), low=F.min("low"), close=legacy_close
    )
    return (
        _build_legacy_partial_bars(filter_priced_ticks(ticks))
        .groupBy(floor_ms(F.col("minute_ms"), grain).alias("start_ms"), "symbol")
        .agg(*prices, differs.alias("differs"))
    )


def build_legacy_candles(ticks: DataFrame, grain: str) -> DataFrame:
    """Build legacy candles in the user-facing schema, plus the ``differs`` flag."""
    columns = ("symbol", start_time(), "open", "high", "low", "close", "differs")
    return build_legacy_bars(ticks, grain).select(*columns)


def _ceil_to_multiple(ms: int, step: int) -> int:
    return ms + -ms % step


def filter_by_trade_time(
    ticks: DataFrame, from_ms: int, until_ms: int | None = None
) -> DataFrame:
    """Keep ticks with a trade time at or after ``from_ms`` and, if given, before ``until_ms``.

    The bounds are expressed on the stored ``trade_ms`` for predicate pushdown, and on
    ``trade_date``, when present, for partition pruning.
    """
    lower_bound = F.lit(_ceil_to_multiple(from_ms, SECOND_MS) - ROUNDING_MS)
    time_filter = F.col("trade_ms") >= lower_bound
    date_filter = F.col("trade_date") >= to_date(lower_bound)
    if until_ms is not None:
        upper_bound = F.lit(_ceil_to_multiple(until_ms, SECOND_MS) - ROUNDING_MS - 1)
        time_filter &= F.col("trade_ms") <= upper_bound
        date_filter &= F.col("trade_date") <= to_date(upper_bound)
    return ticks.filter(
        time_filter & date_filter if "trade_date" in ticks.columns else time_filter
    )


def get_candles_between(
    ticks: DataFrame, grain: str, start: datetime, end: datetime
) -> DataFrame:
    """Return candles starting from ``start`` to ``end`` inclusive, each covering a full bucket."""
    grain_ms = GRAIN_MS[grain]
    from_ms = _ceil_to_multiple(epoch_ms(start), grain_ms)
    until_ms = _ceil_to_multiple(epoch_ms(end) + 1, grain_ms)
    return candles(filter_by_trade_time(ticks, from_ms, until_ms), grain)


def get_latest_bars(
    bars: DataFrame, num_bars: Column | int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each symbol's latest ``num_bars`` bars, with ``position`` 1 for the most recent.

    The window ranks bars rather than trades, so high-volume symbols do not cause skew: each has
    at most one bar per bucket.
    """
    recency_window = Window.partitionBy("symbol", *by).orderBy(F.desc("start_ms"))
    ranked_bars = bars.withColumn("position", F.row_number().over(recency_window))
    return ranked_bars.filter(F.col("position") <= num_bars)


def compute_candle_bodies(candles_df: DataFrame) -> DataFrame:
    """Compute each candle's body (close minus open) and direction (``up``, ``down``, ``flat``)."""
    body = F.col("close") - F.col("open")
    direction = F.when(body > 0, "up").when(body < 0, "down").otherwise("flat")
    return candles_df.select(
        "symbol",
        "time",
        "open",
        "close",
        *alias_columns(body=body, direction=direction),
    )


def deduplicate_candles(candles_df: DataFrame) -> DataFrame:
    """Deduplicate candles on symbol, time and OHLC, adding each group's minimum open and close.

    A bucket that still appears more than once was stored with conflicting prices.
    """
    return candles_df.groupBy("symbol", "time", "open", "high", "low", "close").agg(
        F.min("open").alias("min_open"), F.min("close").alias("min_close")
    )
