"""Retrain models until their forecasts are profitable in a backtest."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.clock import epoch_ms, timestamp_literal
from candlewick.functions.columns import alias_columns
from candlewick.functions.options import options_validation_error, default_options
from candlewick.jobs.registry import Registry
from candlewick.operators import profit, training
from candlewick.operators.joins import cache_join_side, salted_join, union_by_name
from candlewick.operators.ordering import with_running_columns
from candlewick.sources.scratch import materialize

# Chronological train/validation split of each symbol's candles, in tenths. The last tenth is a
# holdout set that does not affect model selection, so it shows whether a model won by chance.
TRAIN_TENTHS = 6
VALIDATION_TENTHS = 3

# The number of candidates per round grows by this factor, so a long queue needs few rounds.
_ROUND_GROWTH_FACTOR = 4


def _split_series(candles: DataFrame) -> DataFrame:
    series = training.build_price_series(
        candles, training.TRAINING_CANDLES * 10 // TRAIN_TENTHS
    )
    splits = {"train_candles": TRAIN_TENTHS, "trial_candles": VALIDATION_TENTHS}
    return series.withColumns(
        {
            name: F.floor(F.col("candles") * tenths / 10).cast("int")
            for name, tenths in splits.items()
        }
    )


def _get_candidate_options(configs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rank each symbol's distinct valid options newest first, followed by the default options."""
    configured = (
        configs.filter(options_validation_error(F.col("ops")).isNull())
        .groupBy("symbol", "ops")
        .agg(F.max(F.struct("created_at", "config_id")).alias("queued"))
        .join(symbols, "symbol", "left_semi")
    )
    candidates = union_by_name(
        [configured, symbols.select("symbol", default_options().alias("ops"))]
    )
    return with_running_columns(
        candidates, ["symbol"], [F.desc("queued")], position="attempt"
    ).drop("queued")


def _train_and_backtest(
    candidates: DataFrame, series: DataFrame, fee: float
) -> DataFrame:
    """Train each candidate on its symbol's training split and backtest it on the later candles."""
    series = series.join(
        cache_join_side(candidates.select("symbol").distinct()), "symbol", "left_semi"
    )
    train_prices = training.slice_candles(F.col("prices"), 0, F.col("train_candles"))
    train_series = series.select(
        "symbol", *alias_columns(prices=train_prices, candles=F.col("train_candles"))
    )
    jobs = training.join_price_series(candidates, train_series, "attempt")
    fits = materialize(
        training.with_fit(jobs, F.xxhash64("symbol", "attempt")).drop("prices")
    )
    models = fits.select("symbol", "attempt", "model", "ops.norm")
    origins = profit.build_backtest_origins(series)
    return fits.join(
        profit.compute_backtest_profit(models, origins, fee), ["symbol", "attempt"]
    )


def retrain_until_profitable(
    registry: Registry, candles: DataFrame, as_of: datetime, fee: float = profit.FEE
) -> DataFrame:
    """Search for and save a profitable model for each symbol without one; return a row per attempt.

    Attempt 0 exists for every traded symbol and backtests the saved forecasts. Each later attempt
    trains the symbol's next candidate options. A symbol's last row gives the reason in ``stopped``:
    ``profitable``, ``too few candles`` for validation, or ``all options tried``.
    """
    candles = materialize(candles)
    series = materialize(_split_series(candles))
    # A position needs one candle to open and another to close.
    can_validate = F.col("trial_candles") >= 2 * profit.MIN_POSITIONS
    is_profitable = profit.is_profitable()
    eligible = series.filter(can_validate)
    baseline = profit.compute_saved_forecast_profit(
        registry.models.read(), registry.guesses.read(), candles, fee
    )
    baseline = (
        series.select("symbol")
        .join(baseline, "symbol", "left")
        .fillna(0, ["positions", "profit"])
    )
    baseline_columns = {
        "attempt": F.lit(0),
        "unseen_profit": F.lit(None).cast("double"),
    }
    rounds = [materialize(baseline.withColumns(baseline_columns))]

    pending = _get_candidate_options(registry.configs.read(), eligible)
    max_attempt = 1
    while True:
        pending = materialize(
            pending.join(rounds[-1].filter(is_profitable), "symbol", "left_anti")
        )
        if pending.isEmpty():
            break
        rounds.append(
            materialize(
                _train_and_backtest(
                    pending.filter(F.col("attempt") <= max_attempt), eligible, fee
                )
            )
        )
        pending = pending.filter(F.col("attempt") > max_attempt)
        max_attempt = max_attempt * _ROUND_GROWTH_FACTOR + 1

    attempts = union_by_name(rounds)
    attempt = F.col("attempt")
    last_attempt = F.coalesce(
        F.min(F.when(is_profitable, attempt)), F.max(attempt)
    ).alias("last")
    validation_sizes = series.select("symbol", "trial_candles")
    cutoffs = (
        attempts.groupBy("symbol").agg(last_attempt).join(validation_sizes, "symbol")
    )
    attempts = salted_join(attempts, cutoffs, ["symbol"], salt=["attempt"]).filter(
        "attempt <= last"
    )
    selected_models = attempts.filter(is_profitable & (attempt > 0)).drop("model_id")
    selected_models = selected_models.withColumn("created_at", timestamp_literal(as_of))
    registry.save_models(
        selected_models, f"retraining at {epoch_ms(as_of)}", per="symbol"
    )

    reason = F.when(is_profitable, "profitable").when(can_validate, "all options tried")
    stop_reason = F.when(attempt == F.col("last"), reason.otherwise("too few candles"))
    return attempts.select(
        *("symbol", attempt.cast("int"), "positions", "profit"),
        *alias_columns(profitable=is_profitable, stopped=stop_reason),
        *(
            "unseen_profit",
            "ops.hidden_layers",
            "ops.learning_rate",
            "ops.norm",
            "model",
        ),
    )
