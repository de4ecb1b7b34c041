"""Streaming jobs that refresh forecasts and train models as input arrives."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.clock import MINUTE_MS, ms_to_timestamp, utc_now
from candlewick.functions.columns import alias_columns, collect_sorted_structs
from candlewick.functions.networks import PRICE_COLUMNS
from candlewick.jobs import trainer
from candlewick.jobs.registry import Registry
from candlewick.operators import bars, forecasting, training
from candlewick.operators.forecasting import CONTEXT_CANDLES, HORIZON
from candlewick.operators.joins import cache_join_side, spread, union_by_name
from candlewick.operators.messages import PRICED_FIELDS, filter_priced_ticks
from candlewick.sources.store import KeyedTable
from candlewick.sources.tables import STEPS_TYPE
from candlewick.streaming.base import StreamJob


class LiveForecastRefresh(StreamJob):
    """Recomputes a symbol's forecast whenever new ticks update its latest candles.

    Each batch calls ``read_models`` and uses the latest valid model for each symbol.

    The context window of candles is stored with each symbol's forecast. Candles are never deleted,
    so one that has left the window cannot re-enter it, and no older history is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        read_models: Callable[[], DataFrame],
        context: int = CONTEXT_CANDLES,
        horizon: int = HORIZON,
    ):
        super().__init__(spark, output)
        self.context, self.horizon = context, horizon
        self.read_models = read_models
        self.forecasts = KeyedTable(
            spark,
            self.path("forecasts"),
            f"symbol string, recent array<struct<{bars.bar_schema(bars.CANDLE_MEASURES)}>>,"
            f" model_id bigint, steps {STEPS_TYPE}",
            key=["symbol"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_priced_ticks(stream_df).select(*PRICED_FIELDS)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        # Stored bars have no trade count, so a non-null count identifies bars updated by this batch.
        incoming_df = bars.build_partial_bars(
            rows, "minute", (*bars.CANDLE_MEASURES, "trades")
        )
        existing_df = self.forecasts.read(before=batch_id).select(F.inline("recent"))
        merged_df = bars.merge_bars(union_by_name([incoming_df, existing_df]))
        symbols_df = cache_join_side(rows.select("symbol").distinct())
        models_df = self.read_models().join(symbols_df, "symbol", "left_semi")
        updated_df = (
            bars.get_latest_bars(merged_df, self.context)
            .groupBy("symbol")
            .agg(
                training.collect_prices(*bars.candle_prices()),
                *alias_columns(
                    recent=collect_sorted_structs(
                        "symbol", "start_ms", *bars.CANDLE_MEASURES
                    ),
                    next_ms=F.max("start_ms") + MINUTE_MS,
                    touched=F.count("trades"),
                ),
            )
            .filter("touched > 0")
            .join(forecasting.get_latest_valid_models(models_df), "symbol", "left")
        )
        predictions = forecasting.predict(
            F.col("model"), F.col("norm"), F.col("prices"), self.horizon
        )
        steps = forecasting.to_forecast_steps(predictions, F.col("next_ms"))
        self.forecasts.upsert(
            spread(updated_df, "symbol").withColumn("steps", steps), batch_id
        )

    def read(self) -> DataFrame:
        steps_df = forecasting.explode_forecast_steps(
            self.forecasts.read().drop("recent")
        )
        time_col = ms_to_timestamp(F.col("t")).alias("time")
        return steps_df.select("symbol", "step", "model_id", time_col, *PRICE_COLUMNS)


class LiveTrainQueue(StreamJob):
    """Enqueues incoming configs in a registry, then trains and forecasts for the pending ones.

    Each batch calls ``read_candles`` and trains as of the current time, or as of ``as_of`` if it is
    set. Candles are read only for symbols with a pending config.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        read_candles: Callable[[], DataFrame],
        as_of: datetime | None = None,
    ):
        super().__init__(spark, output)
        self.registry = Registry(spark, self.path("registry"))
        self.read_candles = read_candles
        self.as_of = as_of

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.registry.configs.append(rows, batch_id)
        trainer.process_queue(
            self.registry, self.read_candles(), self.as_of or utc_now()
        )

    def read(self) -> DataFrame:
        return trainer.get_training_results(self.registry)
