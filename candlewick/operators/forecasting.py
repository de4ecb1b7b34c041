"""Generate forecasts from stored LSTM models."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.clock import MINUTE_MS
from candlewick.functions.networks import PRICE_COLUMNS
from candlewick.operators import catalog, lstm
from candlewick.operators.joins import salted_join

# A forecast takes 100 one-minute candles as input and predicts 10, or 1440 for a full day.
CONTEXT_CANDLES = 100
HORIZON = 10
DAY_AHEAD_HORIZON = 1440


def predict(model: Column, norm: Column, context: Column, horizon: int) -> Column:
    """Predict the candles after a ``prices`` array, as arrays of four prices; null for a null model."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one step")

    def build_offsets(num_items: int, width: int) -> np.ndarray:
        return np.arange(0, num_items + 1, width, dtype=np.int32)

    @F.arrow_udf("array<array<double>>")
    def predict_udf(
        models: pa.Array, norms: pa.Array, price_lists: pa.Array
    ) -> pa.Array:
        model_jsons, scales, contexts = (
            x.to_numpy(zero_copy_only=False) for x in (models, norms, price_lists)
        )
        rows_by_key: dict[tuple[str, int], list[int]] = defaultdict(list)
        for row, (model_json, prices) in enumerate(
            zip(model_jsons, contexts, strict=True)
        ):
            if model_json is not None:
                rows_by_key[model_json, len(prices)].append(row)
        # Batch networks with the same shape, context count and context length to vectorize inference.
        batches: dict[tuple, list] = defaultdict(list)
        for (model_json, length), rows in rows_by_key.items():
            network = lstm.load(model_json)
            batches[length, len(rows), *map(np.shape, network)].append((network, rows))

        results = np.zeros((len(model_jsons), horizon, lstm.NUM_FEATURES))
        for batch in batches.values():
            networks, row_lists = zip(*batch, strict=True)
            scaled = [
                [contexts[row] / scales[row] for row in rows] for rows in row_lists
            ]
            predicted = lstm.forecast(networks, np.array(scaled), horizon)
            row_indices = np.array(row_lists)
            predicted *= scales[row_indices][..., None, None]
            results[row_indices] = predicted
        # Arrow uses this buffer zero-copy and treats NaN as null. Python lists take 7x the memory.
        values = pa.array(results.ravel(), from_pandas=True)
        candles = pa.ListArray.from_arrays(
            build_offsets(len(values), lstm.NUM_FEATURES), values
        )
        forecast_offsets = build_offsets(len(candles), horizon)
        return pa.ListArray.from_arrays(
            forecast_offsets, candles, mask=models.is_null()
        )

    # Mark as nondeterministic so Catalyst never duplicates the call into a filter or a lambda.
    return predict_udf.asNondeterministic()(model, norm, context)


def predict_closes(
    model: Column, norm: Column, prices: Column, origins: Column, horizon: Column
) -> Column:
    """Return the final close that ``predict`` gives from each of the ascending ``origins`` in ``prices``.

    Each origin is the number of candles preceding the forecast. The result is null for a null model.
    """
    close_index = PRICE_COLUMNS.index("close")

    def predict_row(
        model_json: str | None,
        scale: float,
        values: np.ndarray,
        starts: np.ndarray,
        steps: int,
    ) -> np.ndarray | None:
        if model_json is None:
            return None
        series = values.reshape(-1, lstm.NUM_FEATURES) / scale
        predicted = lstm.forecast_from_origins(
            lstm.load(model_json), series, starts, CONTEXT_CANDLES, steps
        )
        return predicted[:, -1, close_index] * scale

    @F.pandas_udf("array<double>")
    def predict_closes_udf(
        model_jsons: pd.Series,
        scales: pd.Series,
        values: pd.Series,
        starts: pd.Series,
        steps: pd.Series,
    ) -> pd.Series:
        return pd.Series(
            map(predict_row, model_jsons, scales, values, starts, steps), dtype=object
        )

    return predict_closes_udf.asNondeterministic()(
        model, norm, prices, origins, horizon
    )


def to_forecast_steps(predicted: Column, start_ms: Column) -> Column:
    """Convert predicted candles to the storage format: structs with timestamps ``t`` one minute apart."""

    def to_step_struct(candle: Column, index: Column) -> Column:
        prices = (candle[i].alias(name) for i, name in enumerate(PRICE_COLUMNS))
        return F.struct(
            *prices, (start_ms + index.cast("bigint") * MINUTE_MS).alias("t")
        )

    return F.transform(predicted, to_step_struct)


def forecast(
    models_df: DataFrame,
    key: str,
    series_df: DataFrame,
    start_ms: int,
    horizon: int = HORIZON,
) -> DataFrame:
    """Add forecast ``steps`` starting at ``start_ms`` to the models whose symbol has a price series.

    ``models_df`` has a ``symbol``, ``model`` and ``norm`` for each value of the column ``key``.
    """
    contexts_df = series_df.select("symbol", "prices")
    joined_df = salted_join(models_df, contexts_df, ["symbol"], salt=[key], costly=True)
    predicted = predict(F.col("model"), F.col("norm"), F.col("prices"), horizon)
    return joined_df.select(
        *models_df.columns, to_forecast_steps(predicted, F.lit(start_ms)).alias("steps")
    )


def get_latest_valid_models(models_df: DataFrame) -> DataFrame:
    """Return the latest valid model for each symbol."""
    latest_df = catalog.get_latest_models(
        catalog.filter_valid_models(models_df), ["symbol"]
    )
    return latest_df.select("symbol", "model_id", "model", "norm")


def join_latest_valid_model(configs_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Join each configuration to its latest valid model, dropping configurations without one."""
    latest_df = catalog.get_latest_models(
        catalog.filter_valid_models(models_df), catalog.OPTIONS_JOIN_KEYS
    )
    return salted_join(
        configs_df, latest_df, catalog.OPTIONS_JOIN_KEYS, salt=["config_id"]
    )


def explode_forecast_steps(forecasts_df: DataFrame) -> DataFrame:
    """Explode ``steps`` into one row per element, with its index as ``step`` and its fields as columns."""
    other_cols = [name for name in forecasts_df.columns if name != "steps"]
    exploded_df = forecasts_df.select(
        *other_cols, F.posexplode("steps").alias("step", "candle")
    )
    return exploded_df.select(*other_cols, "step", "candle.*")
