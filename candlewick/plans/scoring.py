"""Plans for displaying saved forecasts and scoring them against actual prices."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.jobs.registry import Registry
from candlewick.operators import paper_trading, scoring
from candlewick.operators.catalog import filter_by_identifier
from candlewick.sources.tables import read_table, read_tables


def flatten_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per predicted candle, labelled with its model's identifier."""
    return scoring.flatten_forecast(*read_tables(spark, data_dir, "guesses", "models"))


def forecast_price_table(
    spark: SparkSession, data_dir: str, identifier: str | None = None
) -> DataFrame:
    """Format the predicted prices of all named models for display, or only of ``identifier``."""
    forecasts, models = read_tables(spark, data_dir, "guesses", "models")
    if identifier is not None:
        models = filter_by_identifier(models, identifier)
    return scoring.build_price_table(forecasts, models)


def model_by_identifier(
    spark: SparkSession,
    data_dir: str,
    identifier: str | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Return one named model's predicted candles and the actual candles in the same time range.

    ``identifier`` defaults to the first one in the queue. If ``registry`` is given, models and
    forecasts are read from that stored registry instead of ``data_dir``.
    """
    stored_registry = registry and Registry(spark, registry)
    configs, models, forecasts = (
        (
            stored_registry.view(name)
            if stored_registry
            else read_table(spark, data_dir, name)
        )
        for name in ("train_ops", "models", "guesses")
    )
    if identifier is None:
        named_configs = configs.filter("ops.identifier IS NOT NULL")
        identifier = named_configs.selectExpr(
            "min_by(ops.identifier, config_id)"
        ).first()[0]
    ticks = read_table(spark, data_dir, "trade_ticks")
    return scoring.get_series_by_identifier(forecasts, models, ticks, identifier)


def actuals_for_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual minute candles within each named model's forecast time range."""
    forecasts, models, ticks = read_tables(
        spark, data_dir, "guesses", "models", "trade_ticks"
    )
    return scoring.get_actuals_for_forecast(
        forecasts, models, scoring.get_scoring_candles(forecasts, ticks)
    )


def model_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each named model's detail page: predicted closes, actual closes and diagram."""
    forecasts, models, ticks = read_tables(
        spark, data_dir, "guesses", "models", "trade_ticks"
    )
    return scoring.build_model_pages(
        forecasts, models, scoring.get_scoring_candles(forecasts, ticks)
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each predicted candle to the actual candle for the same symbol and minute."""
    forecasts, ticks = read_tables(spark, data_dir, "guesses", "trade_ticks")
    return scoring.compare_forecasts_to_actuals(
        forecasts, scoring.get_scoring_candles(forecasts, ticks)
    )


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for every saved forecast."""
    forecasts, ticks = read_tables(spark, data_dir, "guesses", "trade_ticks")
    return scoring.compute_forecast_error(
        forecasts, scoring.get_scoring_candles(forecasts, ticks)
    )


def forecast_error_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and the number of correct direction predictions per forecast step."""
    forecasts, ticks = read_tables(spark, data_dir, "guesses", "trade_ticks")
    return scoring.compute_error_by_step(
        forecasts, scoring.get_scoring_candles(forecasts, ticks)
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol's models by forecast error, lowest first."""
    models, forecasts, ticks = read_tables(
        spark, data_dir, "models", "guesses", "trade_ticks"
    )
    return scoring.build_leaderboard(
        models, forecasts, scoring.get_scoring_candles(forecasts, ticks)
    )


def paper_trade_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper trade each saved forecast at the next actual prices, with running profit per symbol."""
    return paper_trading.simulate_paper_trades(
        *read_tables(spark, data_dir, "guesses", "trade_ticks")
    )
