"""Score saved forecasts against actual prices.

``candles`` are minute candles from ``bars.build_minute_prices``. Forecasts made at the same time
are skewed towards a few minutes of a popular symbol, so every join to the candles is salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    bucket_ms,
    floor_ms,
    time_of_day,
    ms_to_timestamp,
)
from candlewick.functions.columns import (
    all_not_null,
    array_size_or_zero,
    alias_columns,
    collect_sorted_structs,
)
from candlewick.functions.networks import PRICE_COLUMNS
from candlewick.functions.numbers import CENTS_TYPE
from candlewick.operators.bars import (
    build_minute_prices,
    start_time,
    filter_by_trade_time,
)
from candlewick.operators.catalog import (
    NETWORK_JOIN_KEYS,
    filter_by_identifier,
    with_model_hash,
    join_forecasts_to_models,
)
from candlewick.operators.joins import (
    MAX_BROADCAST_ROWS,
    cache_join_side,
    salted_join,
    union_by_name,
    tiled_join,
)
from candlewick.operators.ordering import with_running_columns
from candlewick.sources.scratch import materialize

MINUTE_JOIN_KEYS = ["start_ms", "symbol"]
_IDENTIFIER_JOIN_KEYS = ["symbol", "identifier"]

_MAX_PUSHDOWN_SYMBOLS = 100


def _step_time_bounds() -> list[Column]:
    """Return aggregates for the first and last minute that a group of forecasts predicts."""
    return alias_columns(
        first_ms=bucket_ms(F.min(F.array_min("steps.t")), "minute"),
        last_ms=bucket_ms(F.max(F.array_max("steps.t")), "minute"),
    )


def get_scoring_candles(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Build the candles needed for scoring: those within each symbol's forecast time range.

    The overall time bounds are pushed down to the scan, as is a symbol filter if there are few.
    """
    spans = (
        forecasts.groupBy("symbol")
        .agg(*_step_time_bounds())
        .filter(all_not_null("first_ms"))
    )
    spans = materialize(spans)
    first_ms, last_ms, symbol_count = spans.agg(
        F.min("first_ms"), F.max("last_ms"), F.count("*")
    ).first()
    if not symbol_count:
        return build_minute_prices(ticks.limit(0))
    ticks = filter_by_trade_time(ticks, first_ms, last_ms + MINUTE_MS)
    if symbol_count <= _MAX_PUSHDOWN_SYMBOLS:
        ticks = ticks.filter(
            F.col("symbol").isin([span.symbol for span in spans.collect()])
        )
    if symbol_count <= MAX_BROADCAST_ROWS:
        minute_ms = bucket_ms(F.col("trade_ms"), "minute")
        ticks = ticks.join(F.broadcast(spans), "symbol")
        ticks = ticks.filter(minute_ms.between(F.col("first_ms"), F.col("last_ms")))
    return build_minute_prices(ticks)


def explode_steps(
    forecasts: DataFrame, *extra_columns: Column | str, outer: bool = False
) -> DataFrame:
    """Return one row per predicted candle: ``step``, its minute as ``start_ms``, and OHLC prices.

    With ``outer``, a forecast without steps produces one row with nulls in those columns.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = forecasts.select(
        "guess_id", "symbol", *extra_columns, explode("steps").alias("step", "candle")
    )
    minute_ms = bucket_ms(F.col("candle.t"), "minute").alias("start_ms")
    return exploded.select(
        "*", minute_ms, *(f"candle.{name}" for name in PRICE_COLUMNS)
    ).drop("candle")


def with_actuals(steps: DataFrame, candles: DataFrame, how: str = "inner") -> DataFrame:
    """Join the actual prices for each step's minute, in columns prefixed with ``actual_``."""
    actuals = candles.withColumnsRenamed(
        {name: f"actual_{name}" for name in PRICE_COLUMNS}
    )
    return salted_join(steps, actuals, MINUTE_JOIN_KEYS, salt=["guess_id"], how=how)


def close_error() -> Column:
    """Return the absolute error between the predicted and actual close, or null if either is null."""
    return F.abs(F.col("close") - F.col("actual_close"))


def _get_model_identifiers(models: DataFrame) -> DataFrame:
    return with_model_hash(models).select(
        *NETWORK_JOIN_KEYS, "model_id", "ops.identifier"
    )


def _get_labelled_steps(forecasts: DataFrame, models: DataFrame) -> DataFrame:
    keyed_forecasts = with_model_hash(forecasts).select(
        *NETWORK_JOIN_KEYS, "guess_id", "steps"
    )
    joined = join_forecasts_to_models(keyed_forecasts, _get_model_identifiers(models))
    return explode_steps(joined, "model_id", "identifier")


def flatten_forecast(forecasts: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per predicted candle and matching model, with the model's identifier."""
    return _get_labelled_steps(forecasts, models).select(
        "guess_id",
        "model_id",
        "step",
        "symbol",
        "identifier",
        start_time(),
        *PRICE_COLUMNS,
    )


def build_price_table(forecasts: DataFrame, models: DataFrame) -> DataFrame:
    """Build the table for a named model's page: time of day and rounded prices for each step."""
    steps = _get_labelled_steps(forecasts, models).filter(
        all_not_null("identifier", "start_ms")
    )
    return steps.select(
        *_IDENTIFIER_JOIN_KEYS,
        "guess_id",
        "model_id",
        "step",
        time_of_day(F.col("start_ms")).alias("time_of_day"),
        *(F.col(name).try_cast(CENTS_TYPE).alias(name) for name in PRICE_COLUMNS),
    )


def compare_forecasts_to_actuals(forecasts: DataFrame, candles: DataFrame) -> DataFrame:
    """Left join each predicted candle to the actual one, which is null if nothing traded."""
    return with_actuals(explode_steps(forecasts), candles, "left").select(
        "guess_id",
        "step",
        "symbol",
        start_time(),
        *PRICE_COLUMNS,
        *(f"actual_{name}" for name in PRICE_COLUMNS),
    )


def compute_forecast_error(forecasts: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute each forecast's MAE, RMSE and MAPE on the close price."""
    steps = explode_steps(
        forecasts, array_size_or_zero("steps").alias("step_count"), outer=True
    )
    abs_error = close_error()
    return (
        with_actuals(steps, candles, "left")
        .groupBy("guess_id", "symbol", "step_count")
        .agg(
            *alias_columns(
                matched=F.count(abs_error).cast("int"),
                mae=F.avg(abs_error),
                rmse=F.sqrt(F.avg(abs_error * abs_error)),
                mape=F.avg(F.try_divide(abs_error, "actual_close")),
            )
        )
    )


def compute_error_by_step(forecasts: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute MAE and the number of correctly predicted directions per symbol and forecast step."""
    steps = explode_steps(forecasts).filter(all_not_null("open", "close"))
    predicted_direction = F.signum(F.col("close") - F.col("open"))
    actual_direction = F.signum(F.col("actual_close") - F.col("actual_open"))
    direction_hits = F.count_if(predicted_direction == actual_direction)
    return (
        with_actuals(steps, candles)
        .groupBy("symbol", "step")
        .agg(
            *alias_columns(
                matched=F.count("*"),
                mae=F.avg(close_error()),
                direction_hits=direction_hits,
            )
        )
    )


def build_leaderboard(
    models: DataFrame, forecasts: DataFrame, candles: DataFrame
) -> DataFrame:
    """Rank each symbol's models by MAPE across all their forecasts."""
    steps = explode_steps(with_model_hash(forecasts), "model_hash").filter(
        all_not_null("close")
    )
    network_scores = (
        with_actuals(steps, candles.filter(F.col("close") != 0))
        .groupBy(*NETWORK_JOIN_KEYS)
        .agg(
            *alias_columns(
                scored=F.count("*"), mape=F.avg(close_error() / F.col("actual_close"))
            )
        )
    )
    joined = salted_join(
        materialize(_get_model_identifiers(models)),
        network_scores,
        NETWORK_JOIN_KEYS,
        salt=["model_id"],
    )
    model_scores = joined.select("model_id", "symbol", "identifier", "scored", "mape")
    # Round to eight decimals so floating-point summation order cannot break ties between models.
    ranked = with_running_columns(
        model_scores, ["symbol"], [F.round("mape", 8), "model_id"]
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def range_join_candles(spans: DataFrame, candles: DataFrame) -> DataFrame:
    """Join each span to its symbol's candles that start between ``first_ms`` and ``last_ms``.

    Joining on symbol alone would compare every span with every candle. Instead, each span is
    clipped to its symbol's traded range, exploded into hourly bins, and joined on symbol and hour.
    """
    candles = materialize(candles)
    traded_ranges = candles.groupBy("symbol").agg(
        *alias_columns(_from=F.min("start_ms"), _to=F.max("start_ms"))
    )
    salt = ["first_ms", "last_ms", "identifier"]
    overlap_start = F.greatest("first_ms", "_from")
    overlap_end = F.least("last_ms", "_to")
    hour_bins = F.when(
        overlap_start <= overlap_end,
        F.sequence(floor_ms(overlap_start, "hour"), overlap_end, F.lit(HOUR_MS)),
    )
    binned_spans = salted_join(spans, traded_ranges, ["symbol"], salt).withColumn(
        "_hour", F.explode(hour_bins)
    )
    binned_candles = candles.withColumn("_hour", floor_ms(F.col("start_ms"), "hour"))
    return (
        salted_join(binned_spans, binned_candles, ["symbol", "_hour"], salt)
        .filter(F.col("start_ms").between(F.col("first_ms"), F.col("last_ms")))
        .drop("_from", "_to", "_hour")
    )


def _get_forecast_spans(forecasts: DataFrame, models: DataFrame) -> DataFrame:
    """Return each identifier's first and last forecast minute and highest matching ``model_id``.

    Forecasts are aggregated per network before the join, so identical models cause no row explosion.
    """
    network_spans = (
        with_model_hash(forecasts)
        .groupBy(*NETWORK_JOIN_KEYS)
        .agg(*_step_time_bounds())
        .filter(all_not_null("first_ms"))
    )
    named_models = materialize(
        _get_model_identifiers(models).filter(all_not_null("identifier"))
    )
    return materialize(
        salted_join(named_models, network_spans, NETWORK_JOIN_KEYS, salt=["model_id"])
        .groupBy(*_IDENTIFIER_JOIN_KEYS)
        .agg(
            *alias_columns(
                first_ms=F.min("first_ms"),
                last_ms=F.max("last_ms"),
                model_id=F.max("model_id"),
            )
        )
    )


def get_actuals_for_forecast(
    forecasts: DataFrame, models: DataFrame, candles: DataFrame
) -> DataFrame:
    """Return the actual candles over each named model's full forecast span."""
    span_columns = alias_columns(
        span_start=ms_to_timestamp(F.col("first_ms")),
        span_end=ms_to_timestamp(F.col("last_ms")),
    )
    actuals = range_join_candles(_get_forecast_spans(forecasts, models), candles)
    return actuals.select(
        *_IDENTIFIER_JOIN_KEYS, start_time(), *span_columns, *PRICE_COLUMNS
    )


def get_series_by_identifier(
    forecasts: DataFrame, models: DataFrame, ticks: DataFrame, identifier: str | None
) -> DataFrame:
    """Return the ``guessed`` and ``actual`` candles over this exact identifier's forecast span."""
    models = materialize(filter_by_identifier(models, identifier))
    model_forecasts = forecasts.join(
        cache_join_side(models.select("symbol").distinct()), "symbol", "left_semi"
    )
    networks = cache_join_side(
        with_model_hash(models).select(*NETWORK_JOIN_KEYS).distinct()
    )
    model_forecasts = materialize(
        with_model_hash(model_forecasts).join(networks, NETWORK_JOIN_KEYS, "left_semi")
    )
    predictions = _get_labelled_steps(model_forecasts, models).filter(
        all_not_null("start_ms")
    )
    spans = _get_forecast_spans(model_forecasts, models).drop("model_id")
    actuals = range_join_candles(spans, get_scoring_candles(model_forecasts, ticks))
    series = {"guessed": predictions, "actual": actuals}
    return union_by_name(
        df.withColumn("series", F.lit(name)) for name, df in series.items()
    ).select(
        "identifier",
        "symbol",
        "series",
        "model_id",
        "guess_id",
        "step",
        start_time(),
        *PRICE_COLUMNS,
    )


def _collect_predicted_steps(forecasts: DataFrame, models: DataFrame) -> DataFrame:
    """Collect each identifier's predicted steps into a sorted ``guessed`` array.

    Forecasts are replicated per model only after aggregation, so those copies are never shuffled.
    """
    named_models = _get_model_identifiers(models).filter(all_not_null("identifier"))
    model_groups = named_models.groupBy(*NETWORK_JOIN_KEYS, "identifier").agg(
        F.collect_list("model_id").alias("ids")
    )
    keyed_forecasts = with_model_hash(forecasts).select(
        *NETWORK_JOIN_KEYS,
        "guess_id",
        *alias_columns(ts=F.col("steps.t"), closes=F.col("steps.close")),
    )
    salts = (["guess_id"], ["identifier"])
    joined = tiled_join(
        materialize(keyed_forecasts),
        materialize(model_groups),
        NETWORK_JOIN_KEYS,
        salts,
    )

    def expand_forecast(forecast: Column) -> Column:
        def build_model_steps(model_id: Column) -> Column:
            def build_step(step_ms: Column, index: Column) -> Column:
                sort_fields = alias_columns(
                    time=ms_to_timestamp(bucket_ms(step_ms, "minute")),
                    guess_id=forecast["guess_id"],
                )
                other_fields = alias_columns(
                    model_id=model_id, step=index, close=forecast["closes"][index]
                )
                return F.struct(*sort_fields, *other_fields)

            steps = F.filter(
                F.transform(forecast["ts"], build_step),
                lambda step: step["time"].isNotNull(),
            )
            return F.coalesce(steps, F.array())

        return F.flatten(F.transform(forecast["ids"], build_model_steps))

    collected_forecasts = F.collect_list(F.struct("guess_id", "ids", "ts", "closes"))
    predicted_steps = F.sort_array(
        F.flatten(F.transform(collected_forecasts, expand_forecast))
    )
    return joined.groupBy(*_IDENTIFIER_JOIN_KEYS).agg(predicted_steps.alias("guessed"))


def build_model_pages(
    forecasts: DataFrame, models: DataFrame, candles: DataFrame
) -> DataFrame:
    """Build one page per named model with its predicted closes, actual closes and latest diagram."""
    spans = _get_forecast_spans(forecasts, models)
    predictions = _collect_predicted_steps(forecasts, models)
    actuals = (
        range_join_candles(spans, candles.select(*MINUTE_JOIN_KEYS, "close"))
        .groupBy(*_IDENTIFIER_JOIN_KEYS)
        .agg(collect_sorted_structs(start_time(), "close").alias("actual"))
    )
    series_columns = alias_columns(
        guessed_times=F.col("guessed.time"),
        guessed_closes=F.col("guessed.close"),
        actual_times=F.coalesce("actual.time", F.array()),
        actual_closes=F.coalesce("actual.close", F.array()),
    )
    diagrams = spans.join(models.select("model_id", "svg"), "model_id")
    pages = predictions.join(diagrams, _IDENTIFIER_JOIN_KEYS).join(
        actuals, _IDENTIFIER_JOIN_KEYS, "left"
    )
    return pages.select(*_IDENTIFIER_JOIN_KEYS, *series_columns, "model_id", "svg")
