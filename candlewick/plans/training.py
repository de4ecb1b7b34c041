"""Plans for model training, forecasting and backtesting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.networks import PRICE_COLUMNS
from candlewick.jobs import model_pages, retraining, trainer
from candlewick.operators import backtests, catalog, forecasting, profit, training
from candlewick.operators.bars import build_minute_prices, get_latest_minute_prices
from candlewick.plans.defaults import AS_OF, open_registry
from candlewick.sources.tables import read_table, read_tables


def _read_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_minute_prices(read_table(spark, data_dir, "trade_ticks"))


def _contexts(
    spark: SparkSession, data_dir: str, count: int, as_of: datetime
) -> DataFrame:
    ticks, models = read_tables(spark, data_dir, "trade_ticks", "models")
    return get_latest_minute_prices(ticks, models, count, as_of)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scaled five-candle training sequences for every pending configuration."""
    configs = catalog.filter_pending_configs(read_table(spark, data_dir, "train_ops"))
    return training.build_training_set(configs, _read_minute_prices(spark, data_dir))


def train_pending(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Train and save a model for every pending configuration, and mark each as done."""
    registry = open_registry(spark, data_dir, output, "train_ops")
    trainer.process_queue(
        registry, _read_minute_prices(spark, data_dir), as_of, horizon=None
    )
    return trainer.get_training_results(registry).select(
        *("config_id", "symbol", "status", "candles"),
        *("iterations_run", "initial_error", "final_error", "model"),
    )


def run_queue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Train, save, forecast and report on every pending configuration, reusing saved models."""
    registry = open_registry(spark, data_dir, output, "train_ops", "models", "guesses")
    trainer.process_queue(registry, _read_minute_prices(spark, data_dir), as_of)
    return trainer.get_training_results(registry).select(
        *("config_id", "symbol", "identifier", "recipient", "status"),
        (F.col("status") == "trained").cast("int").alias("models_added"),
        F.coalesce(F.array_size("steps"), F.lit(0)).alias("forecast_steps"),
        "model",
        F.col("steps.close").alias("closes"),
    )


def form_to_model_page(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Enqueue, train and forecast each submitted form, returning its model card and detail page."""
    registry = open_registry(spark, data_dir, output, "train_ops", "models", "guesses")
    forms, ticks = read_tables(spark, data_dir, "config_requests", "trade_ticks")
    return model_pages.process_forms(registry, forms, ticks, as_of)


def train_default_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Train and save an initial model for every traded symbol, using the starter options."""
    registry = open_registry(spark, data_dir, output)
    return trainer.train_starter_models(
        registry, _read_minute_prices(spark, data_dir), as_of
    ).select(
        *("symbol", "candles", "sequences", "zero_error", "naive_error"),
        *("iterations_run", "final_error", "model"),
    )


def forecast_configs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    context: int = forecasting.CONTEXT_CANDLES,
    horizon: int = forecasting.HORIZON,
) -> DataFrame:
    """Forecast and save the next ``horizon`` minutes for every configuration with a valid model."""
    models = forecasting.join_latest_valid_model(
        *read_tables(spark, data_dir, "train_ops", "models")
    )
    registry = open_registry(spark, data_dir, output)
    candles = _contexts(spark, data_dir, context, as_of)
    forecasts = trainer.forecast(
        registry, models, "config_id", candles, as_of, context, horizon
    )
    steps = forecasting.explode_forecast_steps(forecasts)
    return steps.select("config_id", "step", "symbol", "model_id", *PRICE_COLUMNS, "t")


def forecast_next_day(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    horizon: int = forecasting.DAY_AHEAD_HORIZON,
) -> DataFrame:
    """Forecast and save a full day of minute candles using each symbol's latest valid model."""
    models = forecasting.get_latest_valid_models(read_table(spark, data_dir, "models"))
    registry = open_registry(spark, data_dir, output)
    candles = _contexts(spark, data_dir, forecasting.CONTEXT_CANDLES, as_of)
    forecasts = trainer.forecast(
        registry, models, "symbol", candles, as_of, horizon=horizon
    )
    return forecasting.explode_forecast_steps(forecasts).select(
        "symbol", "step", "model_id", "t", *PRICE_COLUMNS
    )


def holdout_backtest(
    spark: SparkSession, data_dir: str, day: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Train on the data before ``day``, forecast that day, and measure the forecast error."""
    return backtests.run_holdout_backtest(
        read_table(spark, data_dir, "trade_ticks"), day
    )


def option_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three network architectures per symbol and flag the best on later, held-out candles."""
    return backtests.run_architecture_sweep(_read_minute_prices(spark, data_dir))


def rolling_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each symbol's latest model from hourly origins against a last-price baseline."""
    models = forecasting.get_latest_valid_models(read_table(spark, data_dir, "models"))
    return backtests.run_rolling_backtest(models, _read_minute_prices(spark, data_dir))


def retrain_until_profitable(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    fee: float = profit.FEE,
) -> DataFrame:
    """Retrain per symbol in search of a model that backtests profitably; return every attempt."""
    registry = open_registry(spark, data_dir, output, "train_ops", "models", "guesses")
    candles = _read_minute_prices(spark, data_dir)
    return retraining.retrain_until_profitable(registry, candles, as_of, fee)
