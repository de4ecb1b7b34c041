"""Tests for the model registry and the training and forecasting jobs that use it."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pytest import approx

from candlewick.functions.clock import MINUTE_MS
from candlewick.jobs import retraining, trainer
from candlewick.jobs.registry import Registry
from candlewick.operators import backtests, catalog, submissions, training
from candlewick.operators.bars import build_minute_prices
from candlewick.operators.forecasting import join_latest_valid_model
from candlewick.operators.profit import FEE
from candlewick.plans.defaults import AS_OF
from candlewick.sources.store import Table
from tests.brute_force import Network
from tests.samples import (
    NOW_MS,
    config,
    create_input_df,
    make_forecast,
    model,
    make_serialized_network,
    make_sine_wave_ticks,
)
from tests.support import (
    assert_same_rows,
    crash_after,
    collect_rows_by_key,
    collect_rows,
)


def create_candles_df(spark, ticks):
    return build_minute_prices(create_input_df(spark, "trade_ticks", ticks))


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(spark, str(tmp_path))


@pytest.mark.parametrize("writes", [1, 2])
def test_queue_resumes_after_crash_without_duplicates(spark, registry, writes):
    configs = [
        config(1, norm=0.0),
        config(2),
        config(3),
        config(4, identifier="old__4"),
    ]
    registry.create(
        train_ops=create_input_df(spark, "train_ops", configs),
        models=create_input_df(
            spark, "models", [model(7, make_serialized_network(), identifier="old__4")]
        ),
        guesses=create_input_df(
            spark, "guesses", [make_forecast(20, make_serialized_network(), NOW_MS)]
        ),
    )
    candles_df = create_candles_df(spark, make_sine_wave_ticks(40))
    with crash_after(Table, "append", writes), pytest.raises(
        RuntimeError, match="crash"
    ):
        trainer.process_queue(registry, candles_df, AS_OF)
    assert catalog.filter_pending_configs(registry.queue()).count() == 4

    for _ in range(2):
        trainer.process_queue(registry, candles_df, AS_OF + timedelta(hours=1))
    assert catalog.filter_pending_configs(registry.queue()).isEmpty()
    models_df = registry.models.read().select("model_id", "config_id")
    assert_same_rows(models_df, [(7, None), (8, 2), (9, 3)])
    forecasts_df = registry.guesses.read().select("guess_id", "config_id", "model_id")
    assert_same_rows(
        forecasts_df, [(20, None, None), (21, 2, 8), (22, 3, 9), (23, 4, 7)]
    )
    completions = collect_rows_by_key(registry.completions.read(), "config_id")
    assert completions[1]["failure"] == "norm must be positive"
    assert "old__4" in completions[4]["notice"]


def test_invalid_configs_are_marked_failed_without_blocking_others(spark, registry):
    valid_config = config(3, iterations=5, log_period=2, error_thresh=0.0)
    configs = [
        config(1, hidden_layers=[2**31 - 1]),
        config(2, norm=1e-308),
        valid_config,
    ]
    configs += [
        config(4, learning_rate=float("inf")),
        config(5, error_thresh=float("nan")),
    ]
    registry.create(train_ops=create_input_df(spark, "train_ops", configs))
    trainer.process_queue(
        registry,
        create_candles_df(spark, make_sine_wave_ticks(40)),
        AS_OF,
        horizon=None,
    )
    results = collect_rows_by_key(trainer.get_training_results(registry), "config_id")
    statuses = {key: row["status"] for key, row in results.items()}
    assert statuses == dict.fromkeys([1, 2, 4, 5], "failed") | {3: "trained"}
    assert "does not fit in memory" in results[1]["failure"]
    (saved_model,) = collect_rows(registry.models.read())
    assert saved_model["ops"] == valid_config["ops"]
    assert [entry["iter"] for entry in saved_model["error_log"]] == ["0", "2", "4", "5"]
    assert registry.guesses.read().isEmpty()


def test_trains_network_with_millions_of_weights(spark):
    series_df = training.build_price_series(
        create_candles_df(spark, make_sine_wave_ticks(10)), 10
    )
    configs_df = create_input_df(
        spark, "train_ops", [config(1, hidden_layers=[1200], iterations=1)]
    )
    fitted_df = training.with_fit(series_df.join(configs_df, "symbol"), F.lit(1))
    assert fitted_df.selectExpr("failure", "final_error < initial_error").collect() == [
        (None, True)
    ]


def test_rerun_ingests_new_rows_whose_ids_collide_with_generated_ids(spark, registry):
    candles_df = create_candles_df(spark, make_sine_wave_ticks(20))
    models = [model(1, None), model(2, None, identifier="later")]
    for count in (1, 2, 2):
        registry.start_from(
            train_ops=create_input_df(
                spark, "train_ops", [config(9), config(4)][:count]
            ),
            models=create_input_df(spark, "models", models[:count]),
        )
        trainer.process_queue(registry, candles_df, AS_OF, horizon=None)
    saved_df = registry.models.read().select("model_id", "config_id", "ops.identifier")
    assert_same_rows(
        saved_df, [(1, None, None), (2, 9, None), (3, None, "later"), (4, 4, None)]
    )


def test_forecast_is_saved_once_per_as_of_time(spark, registry):
    configs_df = create_input_df(spark, "train_ops", [config(1), config(2)])
    models_df = create_input_df(spark, "models", [model(1, make_serialized_network())])
    networks_df = join_latest_valid_model(configs_df, models_df)
    candles_df = create_candles_df(spark, make_sine_wave_ticks(20))
    for as_of in (AS_OF, AS_OF, AS_OF + timedelta(minutes=1)):
        saved_df = trainer.forecast(
            registry, networks_df, "config_id", candles_df, as_of, 5, 3
        )
        assert [len(row.steps) for row in saved_df.collect()] == [3, 3]
    assert sorted(collect_rows_by_key(registry.guesses.read(), "guess_id")) == [
        1,
        2,
        3,
        4,
    ]


def test_enqueue_appends_new_submissions_and_records_rejection_reasons(spark, registry):
    texts = ["{norm: 1}", "{norm: true}", "{norm: 3}"]
    rows = [
        {"text_id": index, "submitted_at": AS_OF, "symbol": "AAA", "ops_text": text}
        for index, text in enumerate(texts)
    ]
    registry.create(
        train_ops=create_input_df(spark, "train_ops", [config(40, train=False)])
    )
    for count in (2, 3):
        parsed_df = submissions.parse_option_texts(
            create_input_df(spark, "option_texts", rows[:count])
        )
        registry.enqueue(parsed_df, "document")
    queue_df = registry.queue().select("config_id", "ops.norm", "train")
    assert_same_rows(queue_df, [(40, 100.0, False), (41, 1.0, True), (42, 3.0, True)])
    rejected_df = registry.rejected.read().select("submitted", "reason")
    assert_same_rows(rejected_df, [("{norm: true}", "norm has the wrong type")])


def test_identifier_filters_support_exact_and_pattern_matching(spark):
    identifiers = ["a__1", "aXY1", "a\\_1"]
    configs_df = create_input_df(
        spark, "train_ops", [config(i, identifier=x) for i, x in enumerate(identifiers)]
    )
    assert catalog.filter_by_identifier(configs_df, "a__1").count() == 1
    assert catalog.filter_by_identifier_pattern(configs_df, "a__1").count() == 3
    assert catalog.filter_by_identifier_pattern(configs_df, "a\\%").count() == 1


def test_training_uses_only_latest_candles(spark):
    ticks = make_sine_wave_ticks(30)
    candles_df = create_candles_df(spark, ticks)
    closes = [row["price"] for row in ticks[-12:]]
    assert training.build_price_series(candles_df, 12).first().prices[3::4] == closes
    sequences_df = training.build_training_set(
        create_input_df(spark, "train_ops", [config(1, norm=1.0)]), candles_df, 12
    )
    expected = [(0, closes[:5]), (1, closes[5:10]), (2, closes[10:])]
    assert_same_rows(sequences_df.select("sequence_no", "closes"), expected)


def test_holdout_candles_and_other_symbols_do_not_leak_into_training(spark):
    holdout_day = datetime(2024, 3, 11)
    ticks = make_sine_wave_ticks(100, end_ms=1710115200000 + 20 * MINUTE_MS)
    modified_ticks = ticks[:80] + [row | {"price": 500.0} for row in ticks[80:]]
    modified_ticks += make_sine_wave_ticks(9, symbol="BBB")

    def train_models(rows):
        history_df = create_input_df(spark, "trade_ticks", rows)
        sweep_df = backtests.run_architecture_sweep(
            build_minute_prices(history_df), [[3]]
        )
        return (
            backtests.run_holdout_backtest(history_df, holdout_day).first().model,
            sweep_df.first().model,
        )

    assert train_models(ticks) == train_models(modified_ticks)


def test_retraining_continues_until_profitable_or_options_are_exhausted(
    spark, registry
):
    sine_ticks = make_sine_wave_ticks(1000, end_ms=NOW_MS - 90 * 1440 * MINUTE_MS)
    flat_ticks = [
        row | {"symbol": "FLAT", "price": 100.0} for row in make_sine_wave_ticks(100)
    ]
    rising_ticks = [
        row | {"symbol": "RISING", "price": float(row["trade_id"])}
        for row in flat_ticks
    ]
    short_history_ticks = [row | {"symbol": "LUCKY"} for row in rising_ticks[-3:]]
    candles_df = create_candles_df(
        spark, sine_ticks + flat_ticks + rising_ticks + short_history_ticks
    )
    serialized_network = make_serialized_network()
    start_ms = NOW_MS - 10 * MINUTE_MS
    failing_configs = [
        config(config_id, norm=1e-308, iterations=config_id)
        for config_id in range(6, 10)
    ]
    converging_config = config(5, hidden_layers=[8], iterations=150, error_thresh=0.0)
    symbols = ["RISING", "RISING", "LUCKY", "FLAT"]
    forecasts = [
        make_forecast(n, serialized_network, start_ms, symbol, [2000.0] * 10)
        for n, symbol in enumerate(symbols)
    ]
    registry.create(
        train_ops=create_input_df(
            spark, "train_ops", [converging_config, *failing_configs]
        ),
        models=create_input_df(
            spark,
            "models",
            [model(n, serialized_network, symbols[n]) for n in (1, 2, 3)],
        ),
        guesses=create_input_df(spark, "guesses", forecasts),
    )
    result_df = retraining.retrain_until_profitable(registry, candles_df, AS_OF)
    attempts = collect_rows_by_key(result_df, "symbol", "attempt")
    assert {key: row["stopped"] for key, row in attempts.items()} == {
        **{("AAA", attempt): None for attempt in range(5)},
        ("AAA", 5): "profitable",
        ("RISING", 0): "profitable",
        ("LUCKY", 0): "too few candles",
        ("FLAT", 0): None,
        ("FLAT", 1): "all options tried",
    }
    assert attempts["RISING", 0]["profit"] == approx(2 * (100 / 91 - 1 - FEE))
    assert attempts["LUCKY", 0]["profit"] > 0
    assert attempts["FLAT", 0]["profit"] == approx(-FEE)

    profitable_attempt = attempts["AAA", 5]
    new_models_df = (
        registry.models.read().filter("model_id > 3").select("symbol", "model")
    )
    assert_same_rows(new_models_df, [("AAA", profitable_attempt["model"])])
    series = collect_rows(candles_df.filter("symbol = 'AAA'").orderBy("start_ms"))
    profit_by_split = {True: 0.0, False: 0.0}
    for index in range(600, 1000, 10):
        entry_price = series[index]["close"]
        exit_price = series[index + 9]["close"]
        predicted_return = (
            Network(profitable_attempt["model"]).forecast(series[:index], 100.0)[-1][3]
            / entry_price
            - 1
        )
        if abs(predicted_return) > FEE:
            profit_by_split[index < 900] += (exit_price / entry_price - 1) * (
                1 if predicted_return > 0 else -1
            ) - FEE
    assert (
        profitable_attempt["profit"],
        profitable_attempt["unseen_profit"],
    ) == approx((profit_by_split[True], profit_by_split[False]))
    assert profitable_attempt["unseen_profit"] > 0
