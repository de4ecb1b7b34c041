"""Compute the hypothetical profit from trading on forecasts.

Trading rule: at the actual close of a forecast's first candle, go long or short if the predicted
move to its last close exceeds the fee, then exit at the actual close of that last candle.
``profit`` sums those returns after fees, as a fraction of one position; ``positions`` counts them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import all_not_null, alias_columns
from candlewick.functions.networks import PRICE_COLUMNS
from candlewick.operators import backtests, scoring
from candlewick.operators.catalog import NETWORK_JOIN_KEYS, with_model_hash
from candlewick.operators.forecasting import CONTEXT_CANDLES, HORIZON, predict_closes
from candlewick.operators.joins import grouped_salted_join, salted_join
from candlewick.operators.training import slice_candles
from candlewick.sources.scratch import materialize

# Round-trip trading fee, as a fraction of the position.
FEE = 0.0002
# A single winning position could be chance, so it does not make a model profitable.
MIN_POSITIONS = 2


def is_profitable() -> Column:
    """Return whether ``profit`` is positive over at least ``MIN_POSITIONS`` positions."""
    return (F.col("profit") > 0) & (F.col("positions") >= MIN_POSITIONS)


def _net_return(
    entry_price: Column, target_price: Column, exit_price: Column, fee: float
) -> Column:
    """Compute one forecast's return after fees, or null if no position is opened."""
    expected_return = F.try_divide(target_price, entry_price) - 1
    actual_return = F.try_divide(exit_price, entry_price) - 1
    return F.when(
        F.abs(expected_return) > fee, F.signum(expected_return) * actual_return - fee
    )


def _profit_aggregates(returns: Column) -> list[Column]:
    return alias_columns(
        positions=F.count(returns), profit=F.coalesce(F.sum(returns), F.lit(0.0))
    )


def compute_saved_forecast_profit(
    models: DataFrame, forecasts: DataFrame, candles: DataFrame, fee: float = FEE
) -> DataFrame:
    """Return each symbol's latest model that has tradable saved forecasts, with their profit."""
    steps = scoring.explode_steps(with_model_hash(forecasts), "model_hash")
    price_point = F.struct("start_ms", "step", "close", "actual_close")
    signals = (
        scoring.with_actuals(steps.filter(all_not_null("close")), candles)
        .groupBy("guess_id", *NETWORK_JOIN_KEYS)
        .agg(*alias_columns(entry=F.min(price_point), exit=F.max(price_point)))
        .filter(F.col("entry.start_ms") < F.col("exit.start_ms"))
    )
    returns = _net_return(
        F.col("entry.actual_close"),
        F.col("exit.close"),
        F.col("exit.actual_close"),
        fee,
    )
    network_profits = signals.groupBy(*NETWORK_JOIN_KEYS).agg(
        *_profit_aggregates(returns)
    )
    model_profits = salted_join(
        with_model_hash(models), network_profits, NETWORK_JOIN_KEYS, salt=["model_id"]
    )
    latest_model = F.max(
        F.struct("created_at", "model_id", "positions", "profit", "ops", "model")
    )
    return (
        model_profits.groupBy("symbol")
        .agg(latest_model.alias("newest"))
        .select("symbol", "newest.*")
    )


def build_backtest_origins(series: DataFrame) -> DataFrame:
    """Split each series into consecutive holding periods after its first ``train_candles``.

    Periods that end beyond the next ``trial_candles`` form the holdout set, flagged ``unseen``.
    A period spans the forecast horizon, or less if the trial would otherwise have too few
    positions. Context windows overlap, so each series stays in one row with the input ``prices``,
    the forecast ``origins`` as candle offsets into them, and the periods as ``stretches``.
    """
    trial_start = F.col("train_candles")
    prices = F.col("prices")
    holding_candles = F.col("held")
    period_length = F.least(
        F.lit(HORIZON), F.floor(F.col("trial_candles") / MIN_POSITIONS).cast("int")
    )
    origins = F.sequence(
        trial_start, F.col("candles") - holding_candles, holding_candles
    )
    context_start = F.greatest(trial_start - CONTEXT_CANDLES, F.lit(0))

    def build_period(origin: Column) -> Column:
        fields = alias_columns(
            entry=prices[origin * len(PRICE_COLUMNS) + backtests.CLOSE_INDEX],
            exit=prices[
                (origin + holding_candles - 1) * len(PRICE_COLUMNS)
                + backtests.CLOSE_INDEX
            ],
            unseen=origin + holding_candles > trial_start + F.col("trial_candles"),
        )
        return F.struct(*fields)

    with_periods = series.withColumn("held", period_length).withColumn(
        "stretches", F.transform(origins, build_period)
    )
    return with_periods.select(
        *("symbol", "held", "stretches"),
        *alias_columns(
            prices=slice_candles(
                prices, context_start, F.col("candles") - context_start
            ),
            origins=F.transform(origins, lambda origin: origin - context_start),
        ),
    )


def compute_backtest_profit(
    networks: DataFrame, origins: DataFrame, fee: float = FEE
) -> DataFrame:
    """Compute trial ``profit`` and holdout ``unseen_profit`` per symbol and ``attempt``."""
    joined = grouped_salted_join(
        networks, materialize(origins), ["symbol"], ["attempt"]
    )
    targets = predict_closes(
        *map(F.col, ("model", "norm", "prices", "origins", "held"))
    )
    entry_price, exit_price, is_holdout = (
        F.col("stretches")[name] for name in ("entry", "exit", "unseen")
    )
    returns = _net_return(entry_price, F.col("target"), exit_price, fee)
    holdout_profit = F.sum(F.when(is_holdout, returns)).alias("unseen_profit")
    return (
        joined.withColumn("target", F.coalesce(targets, F.array()))
        .select("symbol", "attempt", F.inline(F.arrays_zip("stretches", "target")))
        .groupBy("symbol", "attempt")
        .agg(*_profit_aggregates(F.when(~is_holdout, returns)), holdout_profit)
    )
