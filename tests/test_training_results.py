"""Tests for training and forecasting queries.

Expected results are recomputed from the networks that each query returns or reads.
"""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pytest import approx

from candlewick.functions.clock import epoch_ms
from candlewick.plans import live, training
from candlewick.plans.shared_sql import PRICED_TICKS
from tests.brute_force import (
    Network,
    can_train,
    candles_by_symbol,
    split_sequences,
    get_models_for_config,
    prices,
    get_usable_models,
    zero_error,
)
from tests.samples import NOW_MS
from tests.support import assert_same_rows, collect_rows_by_key, collect_rows

MINUTE = timedelta(minutes=1)


@pytest.fixture
def candles(data):
    return candles_by_symbol(data)


@pytest.fixture
def waiting(data):
    return data.rows("FROM train_ops WHERE train")


@pytest.fixture
def symbol_models(data, candles):
    return {
        row["symbol"]: row
        for row in get_usable_models(data)
        if row["symbol"] in candles
    }


def get_latest_candles(candles, count=11520):
    return candles[-count:]


def compute_forecast(model, candles, horizon=10):
    return Network(model["model"]).forecast(candles, model["ops"]["norm"], horizon)


def approx_forecast_closes(serialized_network, candles, norm):
    return approx(
        [step[3] for step in Network(serialized_network).forecast(candles, norm)]
    )


def test_training_set(spark, data, candles, waiting):
    expected = [
        (
            config["config_id"],
            sequence_no,
            config["symbol"],
            sequence[0]["time"],
            sequence[-1]["time"],
        )
        + tuple((prices(sequence) / config["ops"]["norm"]).T.tolist())
        for config in waiting
        if config["ops"] and (config["ops"]["norm"] or 0) > 0
        for sequence_no, sequence in enumerate(
            split_sequences(get_latest_candles(candles[config["symbol"]]))
        )
    ]
    assert_same_rows(training.training_set(spark, data.path), expected)


def test_train_pending(spark, data, candles, waiting):
    results = collect_rows_by_key(training.train_pending(spark, data.path), "config_id")
    assert len(results) == len(waiting)
    for config in waiting:
        row = results[config["config_id"]]
        ops = config["ops"]
        series = get_latest_candles(candles[config["symbol"]])
        if not can_train(ops, series):
            assert list(row.values())[1:] == [config["symbol"], "failed"] + [None] * 5
            continue
        network = Network(row["model"])
        assert (row["status"], row["candles"]) == ("trained", len(series))
        assert network.sizes == ops["hidden_layers"]
        assert row["final_error"] == approx(
            network.error(series, ops["norm"]), rel=1e-6, abs=0
        )
        assert row["final_error"] < row["initial_error"]
        assert 1 <= row["iterations_run"] <= ops["iterations"]
        if row["iterations_run"] < ops["iterations"]:
            assert row["final_error"] < ops["error_thresh"]


def test_run_queue(spark, data, candles, waiting):
    results = collect_rows_by_key(training.run_queue(spark, data.path), "config_id")
    models = get_usable_models(data)
    assert len(results) == len(waiting)
    for config in waiting:
        row = results[config["config_id"]]
        ops = config["ops"]
        series = get_latest_candles(candles[config["symbol"]])
        assert row["identifier"] == (ops and ops["identifier"])
        assert row["recipient"] == (ops and ops["email"])
        outcome = row["status"], row["models_added"], row["forecast_steps"]
        saved_models = [
            m
            for m in get_models_for_config(config, models)
            if m["created_at"] >= config["created_at"]
        ]
        if not can_train(ops, series):
            assert (*outcome, row["model"], row["closes"]) == (
                "failed",
                0,
                0,
                None,
                None,
            )
            continue
        if saved_models:
            assert (*outcome, row["model"]) == (
                "resumed",
                0,
                10,
                saved_models[-1]["model"],
            )
        else:
            assert outcome == ("trained", 1, 10)
            assert Network(row["model"]).sizes == ops["hidden_layers"]
        assert row["closes"] == approx_forecast_closes(
            row["model"], series, ops["norm"]
        )


def test_live_train_queue(spark, data, candles, waiting):
    results = collect_rows_by_key(live.live_train_queue(spark, data.path), "config_id")
    assert len(results) == len(waiting)
    for config in waiting:
        row = results[config["config_id"]]
        ops = config["ops"]
        series = get_latest_candles(candles[config["symbol"]])
        if not can_train(ops, series):
            assert list(row.values())[1:] == [config["symbol"], "failed"] + [None] * 4
            continue
        network = Network(row["model"])
        assert (row["status"], row["candles"]) == ("trained", len(series))
        assert network.sizes == ops["hidden_layers"]
        assert row["final_error"] == approx(
            network.error(series, ops["norm"]), rel=1e-6, abs=0
        )
        assert row["closes"] == approx_forecast_closes(
            row["model"], series, ops["norm"]
        )


def test_train_default_models(spark, data, candles):
    results = collect_rows_by_key(
        training.train_default_models(spark, data.path), "symbol"
    )
    assert results.keys() == {
        symbol for symbol, series in candles.items() if len(series) >= 2
    }
    for symbol, row in results.items():
        series, network = get_latest_candles(candles[symbol]), Network(row["model"])
        price_diffs = np.vstack(
            [
                np.diff(sequence, axis=0)
                for sequence in split_sequences(prices(series) / 7800)
            ]
        )
        assert (row["candles"], row["sequences"]) == (
            len(series),
            len(split_sequences(series)),
        )
        assert network.sizes == [8, 4, 8]
        assert row["zero_error"] == approx(zero_error(series, 7800), rel=1e-9, abs=0)
        assert row["naive_error"] == approx(np.mean(price_diffs**2), rel=1e-9, abs=0)
        assert row["final_error"] == approx(
            network.error(series, 7800), rel=1e-6, abs=0
        )
        assert row["final_error"] < max(0.03, row["zero_error"] / 2)


def test_forecast_configs(spark, data, candles):
    models = get_usable_models(data)
    expected = [
        (config["config_id"], step, config["symbol"], model["model_id"], *candle)
        + (NOW_MS + 60_000 * step,)
        for config in data.rows("FROM train_ops")
        if config["symbol"] in candles
        for model in get_models_for_config(config, models)[-1:]
        for step, candle in enumerate(
            compute_forecast(model, candles[config["symbol"]])
        )
    ]
    assert_same_rows(training.forecast_configs(spark, data.path), expected)


def test_forecast_next_day(spark, data, candles, symbol_models):
    expected = [
        (symbol, step, model["model_id"], NOW_MS + 60_000 * step, *candle)
        for symbol, model in symbol_models.items()
        for step, candle in enumerate(compute_forecast(model, candles[symbol], 1440))
    ]
    assert_same_rows(training.forecast_next_day(spark, data.path), expected)


def test_live_forecast_refresh(spark, data, candles, symbol_models):
    expected = [
        (
            symbol,
            step,
            model["model_id"],
            candles[symbol][-1]["time"] + (step + 1) * MINUTE,
        )
        + tuple(candle)
        for symbol, model in symbol_models.items()
        for step, candle in enumerate(compute_forecast(model, candles[symbol]))
    ]
    assert_same_rows(live.live_forecast_refresh(spark, data.path), expected)


def test_rolling_forecast_backtest(spark, data, candles, symbol_models):
    expected = []
    for symbol, model in symbol_models.items():
        series = candles[symbol]
        for origin in {
            row["time"].replace(minute=0) for row in series if row["time"].minute < 10
        }:
            history = [row for row in series if row["time"] < origin]
            actuals = [
                row for row in series if origin <= row["time"] < origin + 10 * MINUTE
            ]
            if len(history) >= 100:
                steps = compute_forecast(model, history)
                mae = np.mean(
                    [
                        abs(steps[row["time"].minute][3] - row["close"])
                        for row in actuals
                    ]
                )
                naive_mae = np.mean(
                    [abs(history[-1]["close"] - row["close"]) for row in actuals]
                )
                expected.append(
                    (symbol, origin, model["model_id"], len(actuals), mae, naive_mae)
                )
    assert_same_rows(training.rolling_forecast_backtest(spark, data.path), expected)


def test_holdout_backtest(spark, data, candles):
    results = collect_rows_by_key(training.holdout_backtest(spark, data.path), "symbol")
    holdout_day = datetime(2024, 3, 11)
    for symbol, series in candles.items():
        train_candles = get_latest_candles(
            [row for row in series if row["time"] < holdout_day]
        )
        test_candles = [
            row for row in series if row["time"].date() == holdout_day.date()
        ]
        if len(train_candles) < 2 or not test_candles:
            continue
        row, norm = results.pop(symbol), prices(train_candles).max() or 1.0
        network = Network(row["model"])
        steps = network.forecast(train_candles, norm, 1440)
        errors = [
            steps[(actual["time"] - holdout_day) // MINUTE][3] - actual["close"]
            for actual in test_candles
        ]
        assert (row["train_candles"], row["test_candles"]) == (
            len(train_candles),
            len(test_candles),
        )
        assert row["norm"] == norm
        assert row["mae"] == approx(np.mean(np.abs(errors)))
        assert row["naive_mae"] == approx(
            np.abs(prices(test_candles)[:, 3] - train_candles[-1]["close"]).mean()
        )
        assert network.error(train_candles, norm) < max(
            0.03, zero_error(train_candles, norm) / 2
        )
    assert not results


def test_option_sweep(spark, data, candles):
    results = collect_rows_by_key(
        training.option_sweep(spark, data.path), "symbol", "layers"
    )
    for symbol in candles:
        series = get_latest_candles(candles[symbol], 4320)
        num_sequences = len(series) // 5
        num_validation = num_sequences // 5
        if not num_validation:
            continue
        train_candles = series[: 5 * (num_sequences - num_validation)]
        validation_candles = series[
            5 * (num_sequences - num_validation) : 5 * num_sequences
        ]
        norm = prices(train_candles).max() or 1.0
        rows = [results.pop((symbol, layers)) for layers in ("8 4 8", "8 5 6", "8 8 8")]
        for row in rows:
            network = Network(row["model"])
            assert " ".join(map(str, network.sizes)) == row["layers"]
            assert (row["train_sequences"], row["validation_sequences"]) == (
                num_sequences - num_validation,
                num_validation,
            )
            assert row["norm"] == norm
            assert row["train_error"] == approx(
                network.error(train_candles, norm), rel=1e-6, abs=0
            )
            assert row["validation_error"] == approx(
                network.error(validation_candles, norm), rel=1e-6, abs=0
            )
            assert row["train_error"] < max(0.03, zero_error(train_candles, norm) / 2)
            assert row["best"] == (
                row is min(rows, key=lambda candidate: candidate["validation_error"])
            )
    assert not results


def test_retraining_stops_at_first_profitable_attempt(spark, data, candles):
    attempts = collect_rows(training.retrain_until_profitable(spark, data.path))
    attempts_by_symbol = {}
    for row in sorted(attempts, key=lambda row: row["attempt"]):
        attempts_by_symbol.setdefault(row["symbol"], []).append(row)
        assert row["profitable"] == (row["profit"] > 0 and row["positions"] > 1)
    assert attempts_by_symbol.keys() == candles.keys()
    configs = data.rows("FROM train_ops")
    for symbol, (*earlier_attempts, last_attempt) in attempts_by_symbol.items():
        assert [row["attempt"] for row in earlier_attempts] == list(
            range(last_attempt["attempt"])
        )
        assert not any(row["profitable"] or row["stopped"] for row in earlier_attempts)
        if last_attempt["profitable"]:
            assert last_attempt["stopped"] == "profitable"
        elif len(candles[symbol]) < 14:
            assert (last_attempt["stopped"], last_attempt["attempt"]) == (
                "too few candles",
                0,
            )
        else:
            symbol_options = [row["ops"] for row in configs if row["symbol"] == symbol]
            trainable_options = {
                str(ops) for ops in symbol_options if can_train(ops, candles[symbol])
            }
            assert (last_attempt["stopped"], last_attempt["attempt"]) == (
                "all options tried",
                len(trainable_options) + 1,
            )


def test_live_registry_scoring(spark, data, candles):
    trades = data.rows(f"FROM {PRICED_TICKS} ORDER BY trade_id, price")
    forecasts = [
        (
            "guess",
            row["guess_id"],
            row["symbol"],
            [step or {} for step in row["steps"] or []],
        )
        for row in data.rows("FROM guesses")
    ]
    for model in get_usable_models(data):
        prices_by_minute = {}
        for row in trades:
            if (
                row["symbol"] == model["symbol"]
                and row["loaded_at"] <= model["created_at"]
            ):
                prices_by_minute.setdefault(
                    row["trade_time"].replace(second=0), []
                ).append(row["price"])
        history = [
            {
                "open": trade_prices[0],
                "high": max(trade_prices),
                "low": min(trade_prices),
                "close": trade_prices[-1],
            }
            for _, trade_prices in sorted(prices_by_minute.items())
        ]
        if history:
            start_ms, steps = epoch_ms(model["created_at"]), enumerate(
                compute_forecast(model, history)
            )
            steps = [
                {"close": step[3], "t": start_ms + 60_000 * index}
                for index, step in steps
            ]
            forecasts.append(("model", model["model_id"], model["symbol"], steps))

    expected = []
    for *key, symbol, steps in forecasts:
        actual_closes = {
            epoch_ms(row["time"]) // 60_000: row["close"]
            for row in candles.get(symbol, [])
        }
        predictions = [
            ((step["t"] + 500) // 60_000, step["close"])
            for step in steps
            if step.get("t")
        ]
        abs_errors = [
            abs(close - actual_closes[minute])
            for minute, close in predictions
            if close is not None and minute in actual_closes
        ]
        mae = float(np.mean(abs_errors)) if abs_errors else None
        expected.append(
            (*key, symbol, [step.get("close") for step in steps], len(abs_errors), mae)
        )
    assert_same_rows(live.live_registry_scoring(spark, data.path), expected)
