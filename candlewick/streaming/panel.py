"""Live dashboard panel jobs over a stream of ``message_id``, ``received_at`` and ``message``.

Arrival order is ``received_at``, then ``message_id``. To avoid sending all of a symbol's messages
to a single task, these jobs either pre-aggregate before the shuffle or sort in blocks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import alias_columns
from candlewick.functions.numbers import (
    QUOTE_TYPE,
    round_to_cents,
    exact_notional,
    combine_notional,
    mean_cents,
    split_notional,
)
from candlewick.operators.joins import union_by_name
from candlewick.operators.messages import parse_feed
from candlewick.operators.ordering import with_running_columns
from candlewick.operators.tape import direction, tape_columns
from candlewick.sources.store import KeyedTable, Table
from candlewick.streaming.base import StreamJob, cached, upsert_state

_ARRIVAL_ORDER = ("received_at", "message_id")
_EXACT_COLUMNS = ("exact_price", "exact_quantity")
_TAPE_SCHEMA = (
    "message_id bigint, symbol string, time_of_day string, price double, quantity double,"
    " notional decimal(28,2)"
)


def _to_tape_rows(trades_df: DataFrame) -> DataFrame:
    return trades_df.select(
        "message_id", "symbol", *tape_columns(*map(F.col, _EXACT_COLUMNS))
    )


class LiveTotals(StreamJob):
    """Maintains cumulative trade count, quantity, notional and mean notional for each symbol."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.totals = KeyedTable(
            spark,
            self.path("totals"),
            "symbol string, trades bigint, quantity double, notional double, mean_notional double",
            key=["symbol"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        notional = F.col("price") * F.col("quantity")
        agg_exprs = alias_columns(
            trades=F.count("*"),
            quantity=F.sum("quantity"),
            notional=F.sum(notional),
            mean_notional=F.sum(notional) / F.count("*"),
        )
        return (
            parse_feed(stream_df, ["symbol", "price", "quantity"])
            .groupBy("symbol")
            .agg(*agg_exprs)
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        upsert_state(self.totals, rows, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class LiveLastTrade(StreamJob):
    """Tracks each symbol's trade with the highest ID, ignoring late or redelivered older trades."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.last_trades = KeyedTable(
            spark,
            self.path("last_trades"),
            "symbol string, trade_id bigint, price double, message_id bigint, message string",
            key=["symbol"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_trade = F.max(
            F.struct("trade_id", *_ARRIVAL_ORDER, "price", "message")
        ).alias("newest")
        trades_df = parse_feed(stream_df, ["symbol", "trade_id", "price"])
        return (
            trades_df.groupBy("symbol").agg(latest_trade).select("symbol", "newest.*")
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        upsert_state(self.last_trades, rows, batch_id)

    def read(self) -> DataFrame:
        return self.last_trades.read()


class LiveTape(StreamJob):
    """Appends a row to the trade tape for every trade message."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.tape = Table(spark, self.path("tape"), _TAPE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _to_tape_rows(
            parse_feed(
                stream_df, ["symbol", "trade_ms", "price", "quantity"], _EXACT_COLUMNS
            )
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.tape.append(rows, batch_id)

    def read(self) -> DataFrame:
        return self.tape.read()


class LiveTickDirections(StreamJob):
    """Labels each priced message up or down from its symbol's previous price in arrival order."""

    needs_arrival_order = True

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.ticks = Table(
            spark,
            self.path("ticks"),
            "message_id bigint, symbol string, price double, previous_price double,"
            " direction string",
        )
        self.last_prices = KeyedTable(
            spark,
            self.path("last_prices"),
            "symbol string, price double",
            key=["symbol"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_feed(stream_df, ["symbol", "price"]).select(
            *_ARRIVAL_ORDER, "symbol", "price"
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            # Stored prices have null arrival columns, so each sorts before its symbol's messages.
            previous_prices_df = self.last_prices.read(before=batch_id)
            lagged_df = with_running_columns(
                union_by_name([rows, previous_prices_df]),
                ["symbol"],
                _ARRIVAL_ORDER,
                previous={"previous_price": F.col("price")},
            ).filter("message_id IS NOT NULL")
            tick_direction = direction(F.col("previous_price"), F.col("price"))
            self.ticks.append(lagged_df.select("*", tick_direction), batch_id)
            last_price = F.max_by("price", F.struct(*_ARRIVAL_ORDER)).alias("price")
            self.last_prices.upsert(rows.groupBy("symbol").agg(last_price), batch_id)

    def read(self) -> DataFrame:
        return self.ticks.read()


class LiveDashboard(StreamJob):
    """Maintains the full panel: exact totals, last price, tick direction and the trade tape."""

    _SUMS = ("trades", "quantity", "thousandths", "rest")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.tape = Table(spark, self.path("tape"), _TAPE_SCHEMA)
        self.panel = KeyedTable(
            spark,
            self.path("panel"),
            "symbol string, trades bigint, quantity decimal(38,8), thousandths decimal(38,3),"
            " rest decimal(28,16), last_two array<struct<received_at: timestamp_ntz,"
            f" message_id: bigint, exact_price: {QUOTE_TYPE}, message: string>>",
            key=["symbol"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_feed(
            stream_df, ["symbol", "price", "quantity"], ["trade_ms", *_EXACT_COLUMNS]
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            self.tape.append(_to_tape_rows(rows), batch_id)
            self.panel.upsert(self._updated_panel(rows, batch_id), batch_id)

    def _updated_panel(self, rows: DataFrame, batch_id: int) -> DataFrame:
        thousandths, remainder = split_notional(
            exact_notional(*map(F.col, _EXACT_COLUMNS))
        )
        totals_df = rows.groupBy("symbol").agg(
            *alias_columns(trades=F.count("*"), quantity=F.sum("exact_quantity")),
            *alias_columns(
                thousandths=F.sum(thousandths),
                rest=F.sum(remainder),
                changed=F.lit(True),
            ),
        )
        # Spark applies this small window group limit within each task, before the shuffle.
        recency_window = Window.partitionBy("symbol").orderBy(
            *map(F.desc, _ARRIVAL_ORDER)
        )
        trade_struct = F.struct(*_ARRIVAL_ORDER, "exact_price", "message")
        latest_df = (
            rows.withColumn("recency", F.row_number().over(recency_window))
            .filter("recency <= 2")
            .select("symbol", F.array(trade_struct).alias("last_two"))
        )
        last_two = F.slice(
            F.sort_array(F.flatten(F.collect_list("last_two")), asc=False), 1, 2
        )
        return (
            union_by_name([totals_df, latest_df, self.panel.read(before=batch_id)])
            .groupBy("symbol")
            .agg(
                *(F.sum(name).alias(name) for name in self._SUMS),
                *alias_columns(last_two=last_two, changed=F.bool_or("changed")),
            )
            .filter("changed")
        )

    def read(self) -> DataFrame:
        notional = combine_notional(F.col("thousandths"), F.col("rest"))
        last_trade = F.get("last_two", 0)
        previous_trade = F.get("last_two", 1)
        return self.panel.read().select(
            "symbol",
            "trades",
            *alias_columns(
                quantity=F.col("quantity").cast("decimal(28,6)"),
                notional=round_to_cents(notional),
                mean_notional=mean_cents(notional, F.col("trades")),
                last_price=round_to_cents(last_trade["exact_price"]),
                last_message=last_trade["message"],
            ),
            direction(previous_trade["exact_price"], last_trade["exact_price"]),
        )
