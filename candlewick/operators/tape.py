"""Trade-level views of the trade history: the tape, running totals and tick directions.

Trade ids increase within a symbol, so id ranges split even the busiest symbol into evenly sized
blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.clock import time_of_day
from candlewick.functions.columns import all_not_null, alias_columns
from candlewick.functions.numbers import round_to_cents, exact_notional, to_quote
from candlewick.operators.bars import trade_id_block
from candlewick.operators.ordering import with_running_columns


def _select_non_null(ticks: DataFrame, *columns: str) -> DataFrame:
    return ticks.select(*columns).filter(all_not_null(*columns))


def tape_columns(exact_price: Column, exact_quantity: Column) -> list[Column]:
    """Return the tape columns: time of day, price, quantity and exact notional rounded to cents."""
    return alias_columns(
        time_of_day=time_of_day(F.col("trade_ms")),
        price=F.col("price"),
        quantity=F.col("quantity"),
        notional=round_to_cents(exact_notional(exact_price, exact_quantity)),
    )


def direction(previous_price: Column, price: Column) -> Column:
    """Return ``down`` if the price fell, else ``up`` (including a first or unchanged price)."""
    return F.when(previous_price > price, "down").otherwise("up").alias("direction")


def build_trade_tape(ticks: DataFrame) -> DataFrame:
    """Return trades with all required fields, ranked per symbol (``position`` 1 is the latest)."""
    order_cols = ("trade_id", "trade_ms", "price", "quantity")
    ranked_df = with_running_columns(
        _select_non_null(ticks, "symbol", *order_cols),
        ["symbol"],
        [F.desc(name) for name in order_cols],
        block=-trade_id_block(),
    )
    tape_cols = tape_columns(to_quote(F.col("price")), to_quote(F.col("quantity")))
    return ranked_df.select("symbol", "position", "trade_id", *tape_cols)


def compute_running_totals(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's cumulative count, quantity, notional and mean notional per trade."""
    order_cols = ("trade_id", "price", "quantity")
    sum_exprs = {
        "total_quantity": F.col("quantity"),
        "total_notional": F.col("price") * F.col("quantity"),
    }
    totals_df = with_running_columns(
        _select_non_null(ticks, "symbol", *order_cols),
        ["symbol"],
        order_cols,
        position="trade_count",
        sums=sum_exprs,
        block=trade_id_block(),
    )
    mean_notional = (F.col("total_notional") / F.col("trade_count")).alias(
        "mean_notional"
    )
    return totals_df.select(
        "symbol", "trade_count", "trade_id", *sum_exprs, mean_notional
    )


def compute_tick_directions(ticks: DataFrame) -> DataFrame:
    """Label each trade up or down relative to its symbol's previous trade, whatever the time gap."""
    order_cols = ("trade_id", "price")
    lagged_df = with_running_columns(
        _select_non_null(ticks, "symbol", *order_cols),
        ["symbol"],
        order_cols,
        previous={"previous_price": F.col("price")},
        block=trade_id_block(),
    )
    direction_col = direction(F.col("previous_price"), F.col("price"))
    return lagged_df.select(
        "symbol", "position", *order_cols, "previous_price", direction_col
    )
