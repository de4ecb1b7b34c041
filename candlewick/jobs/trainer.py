"""Training and forecasting jobs backed by a model registry.

``candles`` are minute candles from ``bars.build_minute_prices``, and ``as_of`` is the job's
logical run time.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.clock import (
    epoch_ms,
    timestamp_literal,
    timestamp_to_ms,
    ms_to_timestamp,
)
from candlewick.functions.columns import all_not_null
from candlewick.jobs.registry import Registry
from candlewick.operators import forecasting, training
from candlewick.operators.catalog import filter_pending_configs
from candlewick.operators.forecasting import CONTEXT_CANDLES, HORIZON
from candlewick.operators.joins import cache_join_side
from candlewick.sources.scratch import materialize

QUEUE_RUN_ID = "queue"


def _with_run_times(fits: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``started_at`` (``as_of``) and ``created_at`` (``as_of`` plus the measured runtime)."""
    started_at = timestamp_literal(as_of)
    created_at = ms_to_timestamp(
        timestamp_to_ms(started_at) + F.coalesce("runtime_ms", F.lit(0))
    )
    return fits.withColumns({"started_at": started_at, "created_at": created_at})


def _recover_saved_models(configs: DataFrame, models: DataFrame) -> DataFrame:
    """Return the latest model that an interrupted run already saved for each configuration.

    Models saved by this job have a ``config_id`` and keep the status ``trained``. An imported model
    gets the status ``resumed`` if it is valid, has the same symbol and options, and is no older
    than the configuration.
    """
    trained_models = models.join(configs.select("config_id"), "config_id")
    imported_models = (
        forecasting.join_latest_valid_model(configs, models.filter("config_id IS NULL"))
        .filter(F.col("trained_at") >= F.col("queued_at"))
        .withColumns(
            {"started_at": F.col("trained_at"), "created_at": F.col("trained_at")}
        )
    )

    def to_saved_struct(df: DataFrame, status: str) -> DataFrame:
        fields = (
            "created_at",
            "model_id",
            "started_at",
            "model",
            F.lit(status).alias("status"),
        )
        return df.select("config_id", F.struct(*fields).alias("saved"))

    candidates = to_saved_struct(trained_models, "trained").union(
        to_saved_struct(imported_models, "resumed")
    )
    return candidates.groupBy("config_id").agg(F.max("saved").alias("saved"))


def process_queue(
    registry: Registry,
    candles: DataFrame,
    as_of: datetime,
    horizon: int | None = HORIZON,
) -> None:
    """Process every pending configuration: train, save, forecast, then mark it complete.

    All three writes are idempotent, and a configuration stays pending until the last one, so the
    job can be safely restarted after an interruption at any point. Configurations that cannot be
    trained are marked as failed. Forecasting is skipped if there is no ``horizon``.
    """
    configs = filter_pending_configs(registry.queue()).select(
        "config_id", "symbol", "ops", F.col("created_at").alias("queued_at")
    )
    if configs.isEmpty():
        return
    configs = materialize(
        configs.join(
            _recover_saved_models(configs, registry.models.read()), "config_id", "left"
        )
    )
    required_candles = candles.join(
        cache_join_side(configs.select("symbol").distinct()), "symbol", "left_semi"
    )
    series = training.build_price_series(required_candles, training.TRAINING_CANDLES)
    results = materialize(_train_and_forecast(configs, series, as_of, horizon))

    trained = results.filter(F.col("status") == "trained")
    registry.save_models(
        trained.drop("model_id", "steps"), QUEUE_RUN_ID, per="config_id"
    )
    new_ids = registry.models.read().select(
        "config_id", F.col("model_id").alias("new_id")
    )
    results = results.join(new_ids, "config_id", "left")
    results = results.withColumn("model_id", F.coalesce("model_id", "new_id"))
    if horizon:
        forecasts = results.filter(all_not_null("steps")).withColumn(
            "created_at", timestamp_literal(as_of)
        )
        registry.save_forecasts(forecasts, QUEUE_RUN_ID, per="config_id")
    registry.complete(results.withColumnRenamed("created_at", "finished_at"))


def _train_and_forecast(
    configs: DataFrame, series: DataFrame, as_of: datetime, horizon: int | None
) -> DataFrame:
    """Compute each configuration's ``status``, model and forecast ``steps`` in a single pass."""
    can_train = F.col("fault").isNull()
    training_inputs = (
        training.join_price_series(configs, series, "config_id", how="left")
        .withColumn("fault", training.training_rejection_reason())
        .withColumns(
            {
                "saved": F.when(can_train, F.col("saved")),
                "context": training.last_candles(F.col("prices"), CONTEXT_CANDLES),
                "prices": F.when(can_train & F.col("saved").isNull(), F.col("prices")),
            }
        )
    )
    fits = _with_run_times(
        training.with_fit(training_inputs, F.xxhash64("symbol", "config_id")), as_of
    )
    failure = F.coalesce("fault", "failure")
    status = F.coalesce(
        F.when(failure.isNotNull(), "failed"), "saved.status", F.lit("trained")
    )
    recovered_cols = ("started_at", "created_at", "model")
    results = fits.withColumns(
        {name: F.coalesce(f"saved.{name}", name) for name in recovered_cols}
        | {"model_id": F.col("saved.model_id"), "failure": failure, "status": status}
    )
    if horizon:
        predictions = forecasting.predict(
            F.col("model"), F.col("ops.norm"), F.col("context"), horizon
        )
        results = results.withColumn(
            "steps", forecasting.to_forecast_steps(predictions, F.lit(epoch_ms(as_of)))
        )
    return results.drop("prices", "context", "saved", "fault")


def get_training_results(registry: Registry) -> DataFrame:
    """Return every completed configuration with its model, metrics and forecast ``steps``."""
    model_cols = ("model", "candles", "iterations_run", "initial_error", "final_error")
    models = registry.models.read().select("model_id", *model_cols)
    forecasts = registry.guesses.read().filter(F.col("run") == QUEUE_RUN_ID)
    return (
        registry.completions.read()
        .join(models, "model_id", "left")
        .join(forecasts.select("config_id", "steps"), "config_id", "left")
    )


def train_starter_models(
    registry: Registry, candles: DataFrame, as_of: datetime
) -> DataFrame:
    """Fit a starter model for every symbol, and save it unless the symbol already has one."""
    fits = materialize(_with_run_times(training.fit_starter_models(candles), as_of))
    registry.save_models(fits, "starter", per="symbol")
    return fits


def forecast(
    registry: Registry,
    models: DataFrame,
    key_col: str,
    candles: DataFrame,
    as_of: datetime,
    context_length: int = CONTEXT_CANDLES,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast with each model, save the forecasts once per ``as_of``, and return them.

    ``models`` has one row per ``key_col``, which is either ``config_id`` (see
    ``forecasting.join_latest_valid_model``) or ``symbol`` (see
    ``forecasting.get_latest_valid_models``).
    """
    run_id = (
        f"per {key_col} at {epoch_ms(as_of)}, {horizon} steps from {context_length}"
    )

    def read_saved_forecasts() -> DataFrame:
        return registry.guesses.read().filter(F.col("run") == run_id)

    pending_models = materialize(
        models.join(read_saved_forecasts(), key_col, "left_anti")
    )
    series = training.build_price_series(candles, context_length)
    forecasts = materialize(
        forecasting.forecast(pending_models, key_col, series, epoch_ms(as_of), horizon)
    )
    registry.save_forecasts(
        forecasts.withColumn("created_at", timestamp_literal(as_of)), run_id, key_col
    )
    return read_saved_forecasts()
