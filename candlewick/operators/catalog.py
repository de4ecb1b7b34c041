"""Listing and lookup queries over configurations, models and saved forecasts (*guesses*).

The three tables have no foreign keys, so they are joined on content. Models join to configurations
on ``symbol`` and ``ops``. Struct equality provides the required semantics: null fields compare
equal, and a null struct matches nothing. Forecasts join to models on ``symbol`` and the serialized
``model``, which is compared by hash to avoid shuffling the weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.clock import to_timezone
from candlewick.functions.columns import (
    all_not_null,
    array_size_or_zero,
    alias_columns,
    collect_sorted_structs,
)
from candlewick.functions.json_text import content_hash
from candlewick.functions.networks import error_rates, is_valid_model
from candlewick.functions.options import display_name, format_layers
from candlewick.operators.joins import salted_join, tiled_join
from candlewick.operators.ordering import with_global_row_number
from candlewick.sources.scratch import materialize

OPTIONS_JOIN_KEYS = ["symbol", "ops"]
NETWORK_JOIN_KEYS = ["symbol", "model_hash"]

MAX_OVERVIEW_CARDS = 52


def _created_at_as(name: str) -> Column:
    return F.col("created_at").alias(name)


def with_model_hash(df: DataFrame) -> DataFrame:
    """Add ``model_hash`` to models or forecasts, dropping rows with a null ``model``."""
    # Make the hash non-nullable so joins do not infer an IsNotNull filter that would recompute it.
    model_hash = F.coalesce(content_hash(F.col("model")), F.lit(""))
    return df.filter(all_not_null("model")).withColumn("model_hash", model_hash)


def join_forecasts_to_models(forecasts: DataFrame, models: DataFrame) -> DataFrame:
    """Join each forecast to every model with the same ``symbol`` and ``model_hash``.

    The join reads both sides twice, so they are materialized first to avoid recomputing hashes.
    """
    forecasts = materialize(forecasts)
    models = materialize(models)
    return tiled_join(
        forecasts, models, NETWORK_JOIN_KEYS, salts=(["guess_id"], ["model_id"])
    )


def filter_pending_configs(configs: DataFrame) -> DataFrame:
    """Keep configurations that are pending training."""
    return configs.filter(F.col("train"))


def filter_by_identifier(df: DataFrame, identifier: str) -> DataFrame:
    """Keep configurations or models whose identifier matches exactly."""
    return df.filter(F.col("ops.identifier") == identifier)


def filter_by_identifier_pattern(df: DataFrame, pattern: str) -> DataFrame:
    """Keep rows whose identifier matches a LIKE pattern (``_``, ``%``, no escape character)."""
    return df.filter(F.col("ops.identifier").like(pattern.replace("\\", "\\\\")))


def config_by_id(configs: DataFrame, config_id: int) -> DataFrame:
    """Return the configuration with the given id, with its options flattened into columns."""
    matching_config = configs.filter(F.col("config_id") == config_id)
    return matching_config.select("config_id", "created_at", "symbol", "train", "ops.*")


def get_config_history(configs: DataFrame) -> DataFrame:
    """Return all configurations with flattened options, with ``position`` 1 for the newest."""
    ranked_configs = with_global_row_number(
        configs, [F.desc("created_at"), F.desc("config_id")]
    )
    return ranked_configs.select(
        "config_id", "position", "created_at", "symbol", "train", "ops.*"
    )


def get_next_pending_configs(configs: DataFrame) -> DataFrame:
    """Return each symbol's oldest pending configuration and its total pending count."""
    oldest_pending = (
        filter_pending_configs(configs)
        .groupBy("symbol")
        .agg(
            *alias_columns(
                head=F.min(F.struct("created_at", "config_id", "ops")),
                waiting=F.count("*"),
            )
        )
    )
    return oldest_pending.select(
        "symbol", "head.config_id", "head.created_at", "waiting", "head.ops.*"
    )


def get_latest_models(models: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's latest ``trained_at, model_id, model, norm`` and ``candidates`` count."""
    model_struct = F.struct(
        _created_at_as("trained_at"), "model_id", "model", "ops.norm"
    )
    latest_models = models.groupBy(*group_cols).agg(
        *alias_columns(newest=F.max(model_struct), candidates=F.count("*"))
    )
    return latest_models.select(*group_cols, "newest.*", "candidates")


def filter_valid_models(models: DataFrame) -> DataFrame:
    """Keep models that are valid for forecasting."""
    return models.filter(is_valid_model(F.col("model"), F.col("ops.norm")))


def join_latest_model(configs: DataFrame, models: DataFrame) -> DataFrame:
    """Join each configuration to its latest model, dropping configurations without one."""
    latest_models = get_latest_models(models, OPTIONS_JOIN_KEYS)
    return salted_join(
        configs, latest_models, OPTIONS_JOIN_KEYS, salt=["config_id"]
    ).select("config_id", "symbol", "model_id", "trained_at", "model", "candidates")


def card_display_columns() -> list[Column]:
    """Return a card's name, layers and error sparkline, derived from ``ops`` and ``error_log``."""
    return alias_columns(
        name=display_name(F.col("ops.identifier")),
        layers=format_layers(F.col("ops.hidden_layers")),
        error_rates=error_rates(F.col("error_log")),
    )


def build_model_cards(
    configs: DataFrame, models: DataFrame, limit: int = MAX_OVERVIEW_CARDS
) -> DataFrame:
    """Build the overview page: one card per configuration-model pair or untrained configuration.

    Every configuration produces at least one card, so only the newest ``limit`` can appear. This
    bounds the size of both broadcasts, and the models are scanned once without a shuffle.
    """
    newest_first = [F.desc("config_id"), F.desc("model_id")]
    latest_configs = configs.orderBy(F.desc("config_id")).limit(limit)
    matched_models = (
        models.select(
            *OPTIONS_JOIN_KEYS, "model_id", _created_at_as("trained_at"), "error_log"
        )
        .join(
            F.broadcast(latest_configs.select(*OPTIONS_JOIN_KEYS, "config_id")),
            OPTIONS_JOIN_KEYS,
        )
        .drop(*OPTIONS_JOIN_KEYS)
        .orderBy(*newest_first)
        .limit(limit)
    )
    card_cols = [
        *("config_id", "model_id", "trained_at", "symbol", "train"),
        *("ops.error_thresh", "ops.learning_rate", "ops.iterations"),
        *card_display_columns(),
    ]
    page = F.slice(collect_sorted_structs(*card_cols, ascending=False), 1, limit)
    return (
        latest_configs.join(F.broadcast(matched_models), "config_id", "left")
        .agg(page.alias("page"))
        .select(F.posexplode("page").alias("index", "card"))
        .select((F.col("index") + 1).alias("position"), "card.*")
    )


def build_model_inventory(models: DataFrame) -> DataFrame:
    """List all models, newest first, with content hash, total count and New York creation time."""
    model_hash = content_hash(F.col("model")).alias("model_hash")
    model_metadata = models.select(
        "model_id", "symbol", "created_at", "ops.identifier", model_hash
    )
    return with_global_row_number(
        model_metadata, [F.desc("created_at"), F.desc("model_id")]
    ).select(
        *("model_id", "position", "symbol", "created_at", "identifier"),
        models.agg(F.count("*")).scalar().alias("total"),
        to_timezone(F.col("created_at"), "America/New_York").alias("new_york_time"),
        "model_hash",
    )


def get_model_detail(
    models: DataFrame, forecasts: DataFrame, pattern: str
) -> DataFrame:
    """Return the diagram and weights of models matching ``pattern``, one row per forecast."""
    forecast_keys = with_model_hash(forecasts).select(*NETWORK_JOIN_KEYS, "guess_id")
    forecasts_with_models = join_forecasts_to_models(
        forecast_keys, with_model_hash(filter_by_identifier_pattern(models, pattern))
    )
    return forecasts_with_models.select(
        "model_id", "guess_id", "symbol", "ops.identifier", "svg", "model"
    )


def build_forecast_lineage(
    forecasts: DataFrame, models: DataFrame, configs: DataFrame
) -> DataFrame:
    """Join each forecast to its source models and configurations, ranked newest model first."""
    forecast_metadata = with_model_hash(forecasts).select(
        *NETWORK_JOIN_KEYS,
        "guess_id",
        _created_at_as("guessed_at"),
        array_size_or_zero("steps").alias("step_count"),
    )
    model_metadata = with_model_hash(models).select(
        *NETWORK_JOIN_KEYS, "model_id", "ops", _created_at_as("trained_at")
    )
    config_metadata = configs.select(
        *OPTIONS_JOIN_KEYS, "config_id", "train", _created_at_as("queued_at")
    )
    forecasts_with_models = materialize(
        join_forecasts_to_models(forecast_metadata, model_metadata)
    )
    lineage = (
        tiled_join(
            forecasts_with_models,
            config_metadata,
            OPTIONS_JOIN_KEYS,
            salts=(["guess_id", "model_id"], ["config_id"]),
        )
        .withColumn("identifier", F.col("ops.identifier"))
        .drop("ops", "model_hash")
    )
    sort_order = [F.desc("trained_at"), "model_id", "guess_id", "config_id"]
    return with_global_row_number(lineage, sort_order).select(
        *(
            "guess_id",
            "model_id",
            "config_id",
            "position",
            "symbol",
            "identifier",
            "train",
        ),
        *("guessed_at", "trained_at", "queued_at", "step_count"),
    )


def audit_registry(
    configs: DataFrame, models: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Count each configuration's models and forecasts and derive its ``state``.

    Both are aggregated by model hash before the join, so duplicate content does not cause fan-out.
    """
    model_hash = content_hash(F.col("model")).alias("model_hash")
    model_counts = models.groupBy(*OPTIONS_JOIN_KEYS, model_hash).agg(
        F.count("*").alias("model_count")
    )
    forecast_counts = (
        with_model_hash(forecasts)
        .groupBy(*NETWORK_JOIN_KEYS)
        .agg(F.count("*").alias("guess_count"))
    )
    counts_by_options = (
        salted_join(
            materialize(model_counts),
            forecast_counts,
            NETWORK_JOIN_KEYS,
            salt=["ops"],
            how="left",
        )
        .groupBy(*OPTIONS_JOIN_KEYS)
        .agg(
            *alias_columns(
                model_count=F.sum("model_count"), guess_count=F.sum("guess_count")
            )
        )
    )
    model_count = F.col("model_count")
    forecast_count = F.col("guess_count")
    state = (
        F.when(F.col("train") & (model_count == 0), "waiting")
        .when(F.col("train"), "saved_not_marked")
        .when(model_count == 0, "no_model")
        .when(forecast_count == 0, "no_forecast")
        .when(model_count > 1, "several_models")
        .otherwise("complete")
    )
    return (
        salted_join(
            configs,
            counts_by_options,
            OPTIONS_JOIN_KEYS,
            salt=["config_id"],
            how="left",
        )
        .fillna(0, ["model_count", "guess_count"])
        .select(
            "config_id", "symbol", model_count, forecast_count, state.alias("state")
        )
    )
