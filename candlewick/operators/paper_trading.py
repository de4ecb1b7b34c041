"""Simulate trading on saved forecasts, filling each order at the next actual trade price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.clock import floor_ms, timestamp_to_micros
from candlewick.functions.columns import all_not_null, alias_columns
from candlewick.functions.numbers import to_quote
from candlewick.operators.joins import cache_join_side, salted_join, union_by_name
from candlewick.operators.messages import PRICED_FIELDS, filter_priced_ticks
from candlewick.operators.ordering import with_running_columns
from candlewick.sources.scratch import materialize

# Multiplier from the entry price to the purchase cost, including the fee.
_COST_FACTOR = "1.001BD"
# Sum profits as scaled integers, because Spark rounds sums of high-precision decimals.
_PROFIT_UNIT = "0.00000000001BD"
_UNITS_PER_PROFIT = "100000000000BD"
_PROFIT_TYPE = "decimal(38,11)"

_MINUTE_KEYS = ["symbol", "minute"]


def find_fill_candidates(orders: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return candidates for the first trade at or after each order's ``at_ms``.

    The minimum ``fill`` per order is that trade. It falls in the order's own minute or in the next
    minute with a trade, so only trades in those minutes are shuffled. The search is partitioned by
    symbol and minute to avoid skew on high-volume symbols.
    """
    trades = filter_priced_ticks(ticks).filter("price > 0").select(*PRICED_FIELDS)
    trades = trades.withColumn("minute", floor_ms(F.col("trade_ms"), "minute"))
    orders = orders.withColumn("minute", floor_ms(F.col("at_ms"), "minute"))

    trade_minutes = trades.select(*_MINUTE_KEYS, F.col("minute").alias("traded"))
    all_minutes = union_by_name(
        [trade_minutes, orders.select(*_MINUTE_KEYS)]
    ).distinct()
    next_minute_window = Window.partitionBy("symbol").orderBy(
        F.desc("minute"), F.asc_nulls_first("traded")
    )
    search_minutes = F.array_compact(
        F.array("minute", F.min("traded").over(next_minute_window))
    )
    order_minutes = materialize(
        all_minutes.withColumn("searched", search_minutes).filter("traded IS NULL")
    )
    search_keys = cache_join_side(
        order_minutes.select("symbol", F.explode("searched").alias("minute")).distinct()
    )

    fills = (
        trades.join(search_keys, _MINUTE_KEYS, "left_semi")
        .groupBy(*_MINUTE_KEYS, F.col("trade_ms").alias("at_ms"))
        .agg(F.min(F.struct("trade_ms", "trade_id", "price")).alias("trade"))
    )
    probes = salted_join(orders, order_minutes, _MINUTE_KEYS, salt=orders.columns)
    probes = probes.withColumn("minute", F.explode("searched")).select(*orders.columns)
    next_trade_window = Window.partitionBy(*_MINUTE_KEYS).orderBy(F.desc("at_ms"))
    merged = union_by_name([probes, fills]).withColumn(
        "fill", F.min("trade").over(next_trade_window)
    )
    return merged.filter("trade IS NULL").drop("trade", "minute")


def simulate_paper_trades(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Simulate buying when each forecast is saved and selling at the time of its final step.

    A position is opened only if the final predicted close exceeds the purchase cost. The status is
    ``skipped``, ``closed``, or ``open`` if nothing has traded since the exit time.
    ``total_profit`` is the running total per symbol, ordered by forecast creation time.
    """
    valid_steps = F.filter(
        "steps", lambda step: step["t"].isNotNull() & step["close"].isNotNull()
    )
    final_step = F.try_element_at(valid_steps, F.lit(-1))
    order_times = alias_columns(
        entry_ms=F.call_function(
            "div", timestamp_to_micros(F.col("created_at")) + 999, F.lit(1000)
        ),
        exit_ms=final_step["t"],
    )
    target = final_step["close"].alias("target")
    signals = materialize(
        forecasts.select("guess_id", "symbol", "created_at", target, *order_times)
    )
    orders = signals.filter(all_not_null("target")).unpivot(
        ["guess_id", "symbol"], ["entry_ms", "exit_ms"], "side", "at_ms"
    )

    def first_fill(side: str) -> Column:
        return F.min(F.when(F.col("side") == f"{side}_ms", F.col("fill"))).alias(side)

    fills = (
        find_fill_candidates(orders, ticks)
        .groupBy("guess_id")
        .agg(first_fill("entry"), first_fill("exit"))
    )
    entry_price = F.when(
        F.col("entry.trade_ms") < F.col("exit_ms"), F.col("entry.price")
    )
    cost = to_quote(entry_price) * F.expr(_COST_FACTOR)
    should_buy = F.col("target") > cost
    exit_price = F.when(should_buy, F.col("exit.price"))
    status = (
        F.when(exit_price.isNotNull(), "closed")
        .when(should_buy, "open")
        .otherwise("skipped")
    )
    profit = to_quote(exit_price) - cost
    result_columns = alias_columns(
        entry_price=entry_price, status=status, exit_price=exit_price, profit=profit
    )
    trades = signals.join(fills, "guess_id", "left").select(
        "guess_id", "symbol", "created_at", "target", *result_columns
    )

    profit_units = F.coalesce(
        F.col("profit") * F.expr(_UNITS_PER_PROFIT), F.lit(0)
    ).cast("decimal(23,0)")
    sort_keys = ["created_at", "guess_id"]
    running_totals = with_running_columns(
        materialize(trades), ["symbol"], sort_keys, sums={"units": profit_units}
    )
    total_profit = F.col("units").cast("decimal(26,0)") * F.expr(_PROFIT_UNIT)
    profit_columns = {
        "profit": F.col("profit").cast(_PROFIT_TYPE),
        "total_profit": total_profit.cast(_PROFIT_TYPE),
    }
    return running_totals.withColumns(profit_columns).drop(
        "created_at", "position", "units"
    )
