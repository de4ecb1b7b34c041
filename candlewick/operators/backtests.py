"""Backtests that evaluate models on out-of-sample candles."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    epoch_ms,
    floor_ms,
    ms_to_timestamp,
)
from candlewick.functions.columns import alias_columns, collect_sorted_structs
from candlewick.functions.networks import PRICE_COLUMNS
from candlewick.functions.options import format_layers, default_options
from candlewick.operators import bars
from candlewick.operators.forecasting import (
    CONTEXT_CANDLES,
    DAY_AHEAD_HORIZON,
    HORIZON,
    predict,
)
from candlewick.operators.joins import spread, salted_join
from candlewick.operators.lstm import SEQUENCE_LENGTH
from candlewick.operators.training import (
    collect_prices,
    last_candles,
    build_price_series,
    sequence_error,
    slice_candles,
    get_trainable_series,
    with_fit,
)
from candlewick.sources.scratch import materialize

# A sweep uses three days of minute candles and holds out the latest 20% of sequences.
SWEEP_CANDLES = 4320
SWEEP_LAYER_SIZES = ((8, 4, 8), (8, 8, 8), (8, 5, 6))
_SEQUENCES_PER_HELD_OUT = 5

CLOSE_INDEX = PRICE_COLUMNS.index("close")


def _collect_actuals(origin_ms: Column) -> Column:
    """Collect candles into a sorted array of (minutes since the forecast origin, close)."""
    step = ((F.col("start_ms") - origin_ms) / MINUTE_MS).cast("int")
    return collect_sorted_structs(step.alias("step"), "close").alias("outcomes")


def _mean_close_errors(context_prices: Column) -> list[Column]:
    """Return the MAE against ``outcomes`` of ``predicted`` and of a naive last-close baseline."""

    def mean_absolute_error(forecast_at: Callable[[Column], Column]) -> Column:
        abs_errors = F.transform(
            "outcomes",
            lambda actual: F.abs(forecast_at(actual["step"]) - actual["close"]),
        )
        return F.aggregate(
            abs_errors, F.lit(0.0), lambda acc, x: acc + x
        ) / F.array_size("outcomes")

    return alias_columns(
        mae=mean_absolute_error(lambda step: F.col("predicted")[step][CLOSE_INDEX]),
        naive_mae=mean_absolute_error(lambda step: F.element_at(context_prices, -1)),
    )


def _normalization_factor(prices: Column) -> Column:
    return F.coalesce(F.nullifzero(F.array_max(prices)), F.lit(1.0))


def run_holdout_backtest(ticks: DataFrame, test_day: datetime) -> DataFrame:
    """Train a model per symbol on data before ``test_day`` and score its forecast for that day."""
    split_ms = epoch_ms(test_day)
    train_candles = bars.build_minute_prices(
        bars.filter_by_trade_time(ticks, 0, split_ms)
    )
    test_candles = bars.build_minute_prices(
        bars.filter_by_trade_time(ticks, split_ms, split_ms + DAY_MS)
    )
    prices = F.col("prices")
    candle_count = F.col("candles")
    actuals = test_candles.groupBy("symbol").agg(_collect_actuals(F.lit(split_ms)))
    series_with_actuals = get_trainable_series(train_candles).join(actuals, "symbol")
    jobs = spread(series_with_actuals, "symbol").withColumn(
        "ops", default_options(norm=_normalization_factor(prices))
    )
    context_prices = last_candles(prices, CONTEXT_CANDLES)
    mae, naive_mae = _mean_close_errors(prices)
    return (
        with_fit(jobs, F.xxhash64("symbol"))
        .withColumn(
            "predicted",
            predict(
                F.col("model"), F.col("ops.norm"), context_prices, DAY_AHEAD_HORIZON
            ),
        )
        .select(
            "symbol",
            candle_count.alias("train_candles"),
            "ops.norm",
            F.array_size("outcomes").alias("test_candles"),
            naive_mae,
            mae,
            "model",
        )
    )


def run_architecture_sweep(
    candles: DataFrame,
    architectures: Sequence[Sequence[int]] = SWEEP_LAYER_SIZES,
    num_candles: int = SWEEP_CANDLES,
) -> DataFrame:
    """Train every architecture for each symbol and flag the ``best`` by validation error."""
    num_sequences = F.floor(F.col("candles") / SEQUENCE_LENGTH).cast("int")
    num_validation = F.col("validation_sequences")
    num_train = F.col("train_sequences")
    prices = F.col("prices")
    split_series = (
        build_price_series(candles, num_candles)
        .withColumn(
            "validation_sequences",
            F.floor(num_sequences / _SEQUENCES_PER_HELD_OUT).cast("int"),
        )
        .filter(num_validation > 0)
        .withColumn("train_sequences", num_sequences - num_validation)
        .withColumn(
            "later",
            slice_candles(
                prices, num_train * SEQUENCE_LENGTH, num_validation * SEQUENCE_LENGTH
            ),
        )
        .withColumn("prices", slice_candles(prices, 0, num_train * SEQUENCE_LENGTH))
        .withColumn(
            "shape",
            F.explode(
                F.array(*(F.lit(list(layer_sizes)) for layer_sizes in architectures))
            ),
        )
    )
    options = default_options(
        hidden_layers=F.col("shape"), norm=_normalization_factor(prices)
    )
    jobs = spread(split_series, "symbol", "shape").withColumn("ops", options)
    results = with_fit(jobs, F.xxhash64("symbol", "shape")).select(
        "symbol",
        format_layers(F.col("shape")).alias("layers"),
        num_train,
        num_validation,
        "ops.norm",
        F.col("final_error").alias("train_error"),
        sequence_error(F.col("model"), F.col("ops.norm"), F.col("later")).alias(
            "validation_error"
        ),
        "model",
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        F.asc_nulls_last("validation_error"), "layers"
    )
    is_best = (F.row_number().over(rank_window) == 1).alias("best")
    return results.select(*results.columns[:-1], is_best, "model")


def build_hourly_origins(
    candles: DataFrame, context_length: int = CONTEXT_CANDLES, horizon: int = HORIZON
) -> DataFrame:
    """Return each symbol's hourly forecast origins that have enough history and actuals to score.

    Each row has ``origin_ms``, the ``prices`` of the preceding ``context_length`` candles, and the
    actuals (``outcomes``) for the first ``horizon`` minutes. Candles are grouped into pages of
    ``context_length``, so each origin slices two pages, avoiding a sliding window per candle.
    """
    if not 1 <= horizon <= 60:
        raise ValueError("hourly origins need a horizon from 1 to 60 minutes")
    symbol_window = Window.partitionBy("symbol")
    indexed_candles = candles.withColumn(
        "index", F.row_number().over(symbol_window.orderBy("start_ms")) - 1
    )
    page = F.floor(F.col("index") / context_length).alias("page")
    pages = indexed_candles.groupBy("symbol", page).agg(collect_prices(*PRICE_COLUMNS))
    two_page_prices = F.concat(
        F.lag("prices").over(symbol_window.orderBy("page")), "prices"
    )
    origin_ms = F.col("origin_ms")
    origins = (
        indexed_candles.withColumn("origin_ms", floor_ms(F.col("start_ms"), "hour"))
        .filter(F.col("start_ms") < origin_ms + horizon * MINUTE_MS)
        .groupBy("symbol", "origin_ms")
        .agg(F.min("index").alias("index"), _collect_actuals(origin_ms))
        .filter(F.col("index") >= context_length)
        .select("*", page)
    )
    context_prices = slice_candles(
        F.col("prices"), F.col("index") % context_length, context_length
    ).alias("prices")
    origins_with_prices = origins.join(
        pages.withColumn("prices", two_page_prices), ["symbol", "page"]
    )
    return origins_with_prices.select("symbol", "origin_ms", context_prices, "outcomes")


def replay_forecasts(
    origins: DataFrame, models: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Join each origin to its symbol's model and add the forecast as ``predicted``."""
    origins_with_models = salted_join(
        origins, models, ["symbol"], salt=["origin_ms"], costly=True
    )
    predicted = predict(F.col("model"), F.col("norm"), F.col("prices"), horizon)
    return origins_with_models.withColumn("predicted", predicted)


def run_rolling_backtest(models: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute each model's MAE at every hourly origin, alongside a naive last-close baseline."""
    origins = materialize(build_hourly_origins(materialize(candles)))
    return replay_forecasts(origins, models).select(
        "symbol",
        ms_to_timestamp(F.col("origin_ms")).alias("origin"),
        "model_id",
        F.array_size("outcomes").alias("matched"),
        *_mean_close_errors(F.col("prices")),
    )
