"""Training sets and model fitting.

Spark aggregates trades into one bounded price series per symbol and joins it to each of the
symbol's configurations. Each pair is one row, and rows are fitted in parallel. The workload scales
with the number of symbols and configurations, while a single fit never holds more than
``TRAINING_CANDLES`` candles.
"""

import json
import time
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.clock import ms_to_timestamp
from candlewick.functions.columns import collect_sorted_structs
from candlewick.functions.networks import PRICE_COLUMNS
from candlewick.functions.options import options_validation_error, default_options
from candlewick.operators import bars, lstm
from candlewick.operators.joins import grouped_salted_join, spread, salted_join
from candlewick.session import limit_arrow_batches
from candlewick.sources.tables import ERROR_LOG_TYPE

# A fit uses up to eight days of minute candles, and needs at least one input and one target candle.
TRAINING_CANDLES = 11_520
MIN_CANDLES = 2

# Limit a worker to about a dozen full series in memory at a time, regardless of partition size.
ARROW_BATCH_BYTES = 4 * 2**20

_FIT_RESULT_FIELDS = {
    "model": "string",
    "error_log": ERROR_LOG_TYPE,
    "iterations_run": "int",
    "initial_error": "double",
    "final_error": "double",
    "runtime_ms": "bigint",
    "failure": "string",
}


def collect_prices(*price_cols: Column | str) -> Column:
    """Aggregate candle prices into a flat ``prices`` array, ordered by ``start_ms``."""
    sorted_candles = collect_sorted_structs(
        "start_ms", F.array(*price_cols).alias("prices")
    )
    return F.flatten(sorted_candles["prices"]).alias("prices")


def build_price_series(candles: DataFrame, count: int) -> DataFrame:
    """Collect each symbol's latest ``count`` minute candles into a single row.

    ``prices`` holds the open, high, low and close of each candle, oldest first. The ``candles``
    column holds the candle count.
    """
    by_symbol = bars.get_latest_bars(candles, count).groupBy("symbol")
    return by_symbol.agg(
        collect_prices(*PRICE_COLUMNS), F.count("*").cast("int").alias("candles")
    )


def get_trainable_series(candles: DataFrame) -> DataFrame:
    """Return the training series of symbols with at least ``MIN_CANDLES`` candles."""
    return build_price_series(candles, TRAINING_CANDLES).where(
        F.col("candles") >= MIN_CANDLES
    )


def slice_candles(prices: Column, offset: Column | int, count: Column | int) -> Column:
    """Slice ``count`` candles from a ``prices`` array, skipping the first ``offset`` candles."""
    return F.slice(prices, offset * len(PRICE_COLUMNS) + 1, count * len(PRICE_COLUMNS))


def last_candles(prices: Column, count: int) -> Column:
    """Return the latest ``count`` candles of a ``prices`` array, or all if it has fewer."""
    length = count * len(PRICE_COLUMNS)
    return F.slice(
        prices, F.greatest(F.array_size(prices) - length, F.lit(0)) + 1, length
    )


def build_training_set(
    configs: DataFrame, candles: DataFrame, count: int = TRAINING_CANDLES
) -> DataFrame:
    """Build normalized five-candle sequences for each configuration with a positive norm.

    Sequences span minutes with no trades, and a trailing partial sequence is kept.
    """
    candle_index = F.count("*").over(Window.partitionBy("symbol")) - F.col("position")
    sequences = (
        bars.get_latest_bars(candles, count)
        .withColumn(
            "sequence_no", F.floor(candle_index / lstm.SEQUENCE_LENGTH).cast("int")
        )
        .groupBy("symbol", "sequence_no")
        .agg(collect_sorted_structs("start_ms", *PRICE_COLUMNS).alias("run"))
    )
    norms = configs.select("config_id", "symbol", "ops.norm").where(F.col("norm") > 0)
    return salted_join(
        norms, sequences, ["symbol"], salt=["config_id"], costly=True
    ).select(
        "config_id",
        "sequence_no",
        "symbol",
        ms_to_timestamp(F.array_min("run.start_ms")).alias("start_time"),
        ms_to_timestamp(F.array_max("run.start_ms")).alias("end_time"),
        *(
            F.transform(f"run.{name}", lambda price: price / F.col("norm")).alias(
                f"{name}s"
            )
            for name in PRICE_COLUMNS
        ),
    )


def training_rejection_reason() -> Column:
    """Return the reason a row's ``ops`` or ``candles`` prevent training, or null if valid."""
    count_error = F.when(
        F.coalesce("candles", F.lit(0)) < MIN_CANDLES, "too few candles"
    )
    return F.coalesce(options_validation_error(F.col("ops")), count_error)


def join_price_series(
    configs: DataFrame, series: DataFrame, id_col: str, how: str = "inner"
) -> DataFrame:
    """Join configurations to their symbol's series, co-locating networks of the same shape.

    ``id_col`` uniquely identifies a row within a symbol.
    """
    return grouped_salted_join(
        configs, series, ["symbol"], ["ops.hidden_layers", id_col], how
    )


def with_fit(jobs: DataFrame, seed: Column) -> DataFrame:
    """Fit a network to each row's ``prices`` using its ``ops``; null prices yield null results.

    Adds the model, error log and training metrics, or a ``failure`` message so that one bad
    configuration does not fail the others. A fit depends only on the row and ``seed``, so task
    retries reproduce it. The runtime of a stack of networks trained together is split across
    their ``runtime_ms`` in proportion to their iteration counts.
    Also limits the session's Arrow batch size to ``ARROW_BATCH_BYTES``.
    """
    limit_arrow_batches(jobs.sparkSession, ARROW_BATCH_BYTES)
    result_cols = list(_FIT_RESULT_FIELDS)

    def build_fit_result(
        network: lstm.Network, errors: list[float], options: dict
    ) -> dict:
        iterations = len(errors) - 1
        log_steps = [*range(0, iterations, options["log_period"]), iterations]
        return {
            "model": lstm.serialize_network(network),
            "error_log": [
                {"iter": str(index), "err": repr(errors[index])} for index in log_steps
            ],
            "iterations_run": iterations,
            "initial_error": errors[0],
            "final_error": min(errors[1:]),
        }

    def fit_with_fallback(stack: list[tuple[np.ndarray, dict, int]]) -> list[dict]:
        _, options, seeds = zip(*stack, strict=True)
        start_time = time.perf_counter()
        try:
            with np.errstate(over="raise", invalid="raise"):
                series = [
                    values.reshape(-1, lstm.NUM_FEATURES) / ops["norm"]
                    for values, ops, _ in stack
                ]
                trained = lstm.fit_stack(series, options, seeds)
            fits = [
                build_fit_result(*fit, ops)
                for fit, ops in zip(trained, options, strict=True)
            ]
        except MemoryError as error:
            failure = f"the network does not fit in memory: {error}"
        except FloatingPointError as error:
            failure = f"the numbers left the range of a double: {error}"
        else:
            total_iterations = sum(fit["iterations_run"] for fit in fits)
            iteration_ms = (time.perf_counter() - start_time) * 1000 / total_iterations
            return [
                fit | {"runtime_ms": int(iteration_ms * fit["iterations_run"])}
                for fit in fits
            ]
        if len(stack) == 1:
            return [{"failure": failure}]
        return [fit for job in stack for fit in fit_with_fallback([job])]

    @F.pandas_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _FIT_RESULT_FIELDS.items())
    )
    def fit_networks(
        prices: pd.Series, options: pd.Series, seeds: pd.Series
    ) -> pd.DataFrame:
        jobs_by_shape: dict[tuple, dict[int, tuple]] = defaultdict(dict)
        for row, (values, ops_json, row_seed) in enumerate(
            zip(prices, options, seeds, strict=True)
        ):
            if values is not None:
                ops = json.loads(ops_json)
                jobs_by_shape[len(values), *ops["hidden_layers"]][row] = (
                    values,
                    ops,
                    row_seed % 2**63,
                )

        fits = [dict.fromkeys(result_cols) for _ in range(len(prices))]
        for (_, *layers), group in jobs_by_shape.items():
            num_stacks = -(-len(group) // lstm.get_max_stack_size(layers))
            for rows in np.array_split(list(group), num_stacks):
                for row, fit in zip(
                    rows, fit_with_fallback(list(map(group.get, rows))), strict=True
                ):
                    fits[row] |= fit
        return pd.DataFrame(fits, columns=result_cols, dtype=object)

    # Mark the UDF nondeterministic so Catalyst never copies it into a filter and trains twice.
    fit_col = fit_networks.asNondeterministic()("prices", F.to_json("ops"), seed)
    return jobs.withColumn("_fit", fit_col).select(*jobs.columns, "_fit.*")


def sequence_error(model: Column, norm: Column, prices: Column) -> Column:
    """Compute a model's mean squared error on normalized five-candle sequences of ``prices``."""

    def compute_mse(
        serialized_model: str | None, scale: float, values: np.ndarray
    ) -> float | None:
        sequences = lstm.split_sequences(values.reshape(-1, lstm.NUM_FEATURES) / scale)
        return (
            lstm.mean_squared_error(lstm.load(serialized_model), *sequences)
            if serialized_model
            else None
        )

    @F.pandas_udf("double")
    def sequence_errors(
        models: pd.Series, scales: pd.Series, values: pd.Series
    ) -> pd.Series:
        return pd.Series(map(compute_mse, models, scales, values), dtype=float)

    return sequence_errors(model, norm, prices)


def _baseline_error(repeat_previous: bool) -> Column:
    """Compute the training error of a baseline that predicts zero or the previous candle."""
    prices = F.col("prices")
    num_features = len(PRICE_COLUMNS)

    def squared_error(price: Column, index: Column) -> Column:
        prediction = F.get(prices, index - num_features) if repeat_previous else 0.0
        is_target = index % (num_features * lstm.SEQUENCE_LENGTH) >= num_features
        return F.when(
            is_target, F.pow((price - prediction) / F.col("ops.norm"), 2)
        ).otherwise(0.0)

    total = F.aggregate(
        F.transform(prices, squared_error), F.lit(0.0), lambda acc, x: acc + x
    )
    return total / (num_features * (F.col("candles") - F.col("sequences")))


def fit_starter_models(candles: DataFrame) -> DataFrame:
    """Fit a model per symbol with the default options, and add zero and naive baseline errors."""
    jobs = (
        spread(get_trainable_series(candles), "symbol")
        .withColumn("ops", default_options())
        .withColumn(
            "sequences", F.ceil(F.col("candles") / lstm.SEQUENCE_LENGTH).cast("int")
        )
        .withColumn("zero_error", _baseline_error(repeat_previous=False))
        .withColumn("naive_error", _baseline_error(repeat_previous=True))
    )
    return with_fit(jobs, F.xxhash64("symbol")).drop("prices")
