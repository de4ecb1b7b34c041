"""Tests for LSTM serialization, training and forecasting."""

import numpy as np
import pytest
from pytest import approx

from candlewick.functions.options import DEFAULT_OPTIONS
from candlewick.operators import lstm
from tests.samples import make_serialized_network, options

SINE_WAVE_CANDLES = np.repeat(1 + 0.03 * np.sin(np.arange(600) / 10), 4).reshape(-1, 4)


def test_network_serialization_round_trip():
    serialized = lstm.serialize_network(
        lstm.fit(SINE_WAVE_CANDLES, options(hidden_layers=[3, 2]), seed=1)[0]
    )
    assert lstm.serialize_network(lstm.load(serialized)) == serialized
    assert serialized.startswith('{"layers":[{"b":[')
    assert " " not in serialized


@pytest.mark.parametrize(("candles", "targets"), [(2, 1), (10, 8), (11, 8), (12, 9)])
def test_short_last_sequence_excludes_padding_from_targets(candles, targets):
    assert lstm.split_sequences(SINE_WAVE_CANDLES[:candles])[1].sum() == targets


def test_gradients_match_finite_differences():
    network = lstm.load(make_serialized_network([3, 2]))
    sequences = lstm.split_sequences(np.random.default_rng(0).normal(size=(12, 4)))
    for matrix, gradient in zip(
        network, lstm.compute_gradients(network, *sequences), strict=True
    ):
        for index in np.ndindex(matrix.shape):
            weight, errors = matrix[index], []
            for delta in (1e-5, -1e-5, 0):
                matrix[index] = weight + delta
                errors.append(lstm.mean_squared_error(network, *sequences))
            assert gradient[index] == approx((errors[0] - errors[1]) / 2e-5, abs=1e-9)


def test_network_beats_naive_baseline_on_held_out_sine_wave():
    train_options = options(hidden_layers=[8], iterations=150, error_thresh=0.0)
    network, errors = lstm.fit(SINE_WAVE_CANDLES[:500], train_options, seed=1)
    holdout_mse = lstm.mean_squared_error(
        network, *lstm.split_sequences(SINE_WAVE_CANDLES[500:])
    )
    assert len(errors) == 151
    assert holdout_mse < np.mean(np.diff(SINE_WAVE_CANDLES[500:], axis=0) ** 2)


def test_training_stops_at_first_epoch_below_error_threshold():
    _, errors = lstm.fit(
        SINE_WAVE_CANDLES, options(iterations=500, error_thresh=6e-6), seed=1
    )
    assert errors[-1] < 6e-6 <= min(errors[:-1])


@pytest.mark.parametrize(
    "series",
    [
        SINE_WAVE_CANDLES,
        SINE_WAVE_CANDLES * 1e9,
        SINE_WAVE_CANDLES[:2],
        np.ones((9, 4)),
        np.zeros((9, 4)),
    ],
)
@pytest.mark.parametrize("rate", [1e-6, 1000.0])
def test_one_epoch_reduces_error_at_any_learning_rate(series, rate):
    _, errors = lstm.fit(series, options(iterations=1, learning_rate=rate), seed=1)
    assert errors[1] < errors[0]


@pytest.mark.parametrize("rate", [0.5, 1.0, 1000.0])
def test_every_epoch_uses_requested_learning_rate_and_records_error(monkeypatch, rate):
    rates, original_one_pass = [], lstm._Adam.one_pass

    def spy_one_pass(optimizer, *args):
        rates.append(optimizer.rate)
        original_one_pass(optimizer, *args)

    monkeypatch.setattr(lstm._Adam, "one_pass", spy_one_pass)
    _, errors = lstm.fit(
        SINE_WAVE_CANDLES,
        options(iterations=6, learning_rate=rate, error_thresh=0.0),
        seed=1,
    )
    assert rates == [rate] * 6
    assert len(errors) == 7


@pytest.mark.parametrize("candles", [2, 5, 50])
def test_fit_beats_zero_baseline_on_price_crash(candles):
    series = np.vstack([np.full(4, 100_000.0), np.ones((candles - 1, 4))])
    network, errors = lstm.fit(series, DEFAULT_OPTIONS, seed=1)
    assert (
        lstm.mean_squared_error(network, *lstm.split_sequences(series))
        == min(errors)
        < 0.03
    )


def test_one_epoch_with_default_options_explains_most_random_walk_variance():
    random_walk = np.repeat(
        1 + np.random.default_rng(0).normal(0, 1e-3, 5000).cumsum(), 4
    ).reshape(-1, 4)
    _, errors = lstm.fit(random_walk, DEFAULT_OPTIONS, seed=1)
    assert len(errors) == 2
    assert errors[1] < 0.02 * random_walk.var()


def test_one_epoch_reduces_error_on_noise():
    for seed in range(100):
        noise = np.random.default_rng(seed).integers(0, 2, (11, 4)).astype(float)
        _, errors = lstm.fit(noise, options(iterations=1, hidden_layers=[1]), seed)
        assert errors[1] < errors[0]


def test_fit_is_deterministic_per_seed():
    first, same_seed, other_seed = (
        lstm.serialize_network(lstm.fit(SINE_WAVE_CANDLES, options(), seed)[0])
        for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed


@pytest.mark.parametrize("layers", [[1], [3, 2]])
@pytest.mark.parametrize("candles", [2, 11, 598])
def test_fit_stack_matches_individual_fits(layers, candles):
    series = [
        SINE_WAVE_CANDLES[:candles],
        SINE_WAVE_CANDLES[-candles:] * 3,
        SINE_WAVE_CANDLES[:candles] ** 2,
    ]
    train_options = [
        options(
            hidden_layers=layers, error_thresh=0.0, iterations=2, learning_rate=1000.0
        ),
        options(hidden_layers=layers, error_thresh=1.0),
        options(hidden_layers=layers, error_thresh=0.0, iterations=5),
    ]
    stacked_fits = lstm.fit_stack(series, train_options, [1, 2, 3])
    individual_fits = map(lstm.fit, series, train_options, [1, 2, 3])
    assert [len(errors) for _, errors in stacked_fits] == [3, 2, 6]
    for (network, errors), (expected, expected_errors) in zip(
        stacked_fits, individual_fits, strict=True
    ):
        assert (lstm.serialize_network(network), errors) == (
            lstm.serialize_network(expected),
            expected_errors,
        )


@pytest.mark.parametrize("forget_bias", [-5.0, 0.0, 5.0])
@pytest.mark.parametrize(
    "origins", [range(63, 600, 10), range(8, 13, 2), [100], [101, 108, 600]]
)
def test_forecast_from_origins_matches_per_context_forecasts(forget_bias, origins):
    network = lstm.load(make_serialized_network([3, 2]))
    network[2][3:6] += forget_bias
    forecasts = lstm.forecast_from_origins(
        network, SINE_WAVE_CANDLES, np.array(origins), 100, 10
    )
    for origin, steps in zip(origins, forecasts, strict=True):
        context = SINE_WAVE_CANDLES[:origin][-100:].reshape(1, 1, -1)
        assert steps == approx(
            lstm.forecast([network], context, 10)[0, 0], rel=0, abs=1e-14
        )


def test_forecast_from_origins_skips_candles_beyond_effective_memory(monkeypatch):
    network = lstm.fit(SINE_WAVE_CANDLES, DEFAULT_OPTIONS, seed=1)[0]
    origins = np.arange(100, 600, 10)
    candle_counts = []
    original_advance = lstm._advance

    def spy_advance(network, candles, *args):
        candle_counts.append(candles.shape[-1])
        return original_advance(network, candles, *args)

    monkeypatch.setattr(lstm, "_advance", spy_advance)
    lstm.forecast_from_origins(network, SINE_WAVE_CANDLES, origins, 100, 1)
    assert sum(candle_counts) < 60 * len(origins)
