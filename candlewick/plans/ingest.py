"""Queries that ingest the feed into trade and candle tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import alias_columns
from candlewick.jobs import candle_tables, exports
from candlewick.jobs.trade_history import TradeHistory
from candlewick.operators import messages
from candlewick.operators.joins import union_by_name
from candlewick.sources import landing
from candlewick.sources.scratch import new_scratch_path
from candlewick.sources.tables import read_table, stream_table
from candlewick.streaming.ingest import (
    Collector,
    Loader,
    MarketDataPipeline,
    TradeStore,
)

# Pre-aggregate trades by price so that a busy minute contributes only a few rows to the join.
TRADES_AT_EXTREMES_SQL = """
    WITH levels AS (
        SELECT symbol, price, count(*) AS trades, sum(quantity) AS volume,
               trade_time - make_dt_interval(0, 0, 0, second(trade_time)) AS time
        FROM trades
        WHERE trade_time >= CAST(:since AS TIMESTAMP_NTZ)
          AND symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL
        GROUP BY ALL
    )
    SELECT symbol,
           sum(trades) AS trades,
           sum(if(price = high, trades, 0)) AS at_high,
           sum(if(price = low, trades, 0)) AS at_low,
           sum(volume) AS volume,
           max(time) AS last_minute
    FROM levels JOIN candles_minute USING (symbol, time)
    GROUP BY symbol
"""


def collect_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed's JSON messages to landing files and return the records with their window."""
    collector = Collector(spark, output or new_scratch_path(spark, "collector"))
    return collector.catch_up(stream_table(spark, data_dir, "feed_messages"))


def load_landed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write out ``landed_files``, load each file once into a raw table, and return its records."""
    loader = Loader(spark, output or new_scratch_path(spark, "loader"))
    landing_dir = loader.path("landing")
    landing.deliver_files(read_table(spark, data_dir, "landed_files"), landing_dir)
    return loader.load(landing_dir).select("file_name", "payload")


def trades_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw table into typed columns and register it as the ``trades`` temp view."""
    trades = messages.trades(read_table(spark, data_dir, "raw_trades"))
    trades.createOrReplaceTempView("trades")
    return trades


def build_trade_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the raw table's priced trades by date, and return totals per date and symbol."""
    store = TradeStore(spark, output or new_scratch_path(spark, "trade-store"))
    stored_df = store.catch_up(stream_table(spark, data_dir, "raw_trades"))
    return stored_df.groupBy("trade_date", "symbol").agg(
        *alias_columns(
            trades=F.count("*"),
            first_trade_id=F.min("trade_id"),
            last_trade_id=F.max("trade_id"),
            volume=F.sum("quantity"),
            dollar=F.sum("dollar"),
        )
    )


def merge_new_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the trade history, merge in the raw table, and count new trades per symbol and date."""
    history = TradeHistory(spark, output or new_scratch_path(spark, "history"))
    raw_df = read_table(spark, data_dir, "raw_trades")
    history.merge(read_table(spark, data_dir, "trade_ticks"), source="history")
    history.merge(
        messages.parse_payloads(raw_df, [*messages.PRICED_FIELDS, "quantity"]),
        source="raw",
    )
    added_count = F.count_if(F.col("source") == "raw")
    grouped = history.read().groupBy("symbol", "trade_date")
    return grouped.agg(
        *alias_columns(trades=F.count("*"), added=added_count, volume=F.sum("quantity"))
    )


def raw_to_candle_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the minute, hour and day candle tables from the raw table, and return their union."""
    output = output or new_scratch_path(spark, "candle-tables")
    raw_df = read_table(spark, data_dir, "raw_trades")
    candle_tables.build_candle_tables(
        messages.parse_payloads(raw_df, messages.PRICED_FIELDS), output
    )
    return union_by_name(
        spark.table(f"candles_{grain}").select(F.lit(grain).alias("grain"), "*")
        for grain in candle_tables.CANDLE_GRAINS
    )


def feed_to_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline from the feed through landing files and a raw table to minute candles."""
    pipeline = MarketDataPipeline(
        spark, output or new_scratch_path(spark, "market-path")
    )
    candles = pipeline.catch_up(stream_table(spark, data_dir, "feed_messages"))
    return candles.drop("grain", "last_loaded_at")


def adhoc_sql_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "2024-03-12 12:00:00",
) -> DataFrame:
    """Count each symbol's trades at the minute's high or low, export as JSON, and read it back."""
    exports.register_market_views(read_table(spark, data_dir, "raw_trades"))
    output = output or new_scratch_path(spark, "export")
    return exports.export_sql(
        spark, TRADES_AT_EXTREMES_SQL, {"since": since}, output
    ).read()
