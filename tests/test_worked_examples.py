"""Tests against hand-computed results for a synthetic dataset: nine trades and a small registry."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pytest import approx

from candlewick.functions.clock import MINUTE_MS, epoch_ms
from candlewick.jobs import model_pages
from candlewick.jobs.registry import Registry
from candlewick.plans import live, market, registry, scoring, training
from candlewick.plans.defaults import AS_OF
from tests.brute_force import Network
from tests.samples import (
    GOLDEN_START,
    GOLDEN_TICKS,
    NOW_MS,
    config,
    make_forecast,
    message,
    model,
    make_serialized_network,
    make_sine_wave_ticks,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows_by_key

START_MS = epoch_ms(GOLDEN_START)
# Closing prices are 7404 for minute 0, 7420 for minute 1 and 7380 for minute 3.
MINUTES = [GOLDEN_START + timedelta(minutes=offset) for offset in range(5)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    older_network = make_serialized_network(seed=1)
    newer_network = make_serialized_network(seed=2)
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        trade_ticks=GOLDEN_TICKS,
        feed_messages=[
            {
                "message_id": index,
                "received_at": row["loaded_at"],
                "message": message(row),
            }
            for index, row in enumerate(GOLDEN_TICKS)
        ],
        train_ops=[
            config(1, train=False, identifier="up__1"),
            config(2, hidden_layers=[6, 4]),
        ],
        models=[
            model(10, older_network, days_ago=2, log_length=11, identifier="up__1"),
            model(11, newer_network, log_length=1, identifier="up__1"),
            model(12, newer_network, identifier="upXY1"),
        ],
        guesses=[
            make_forecast(20, older_network, START_MS, closes=[7400.005, 7430.0]),
            make_forecast(
                21,
                newer_network,
                START_MS + 2 * MINUTE_MS,
                closes=[7000.0, 7383.0, 7500.0],
            ),
            make_forecast(22, None, START_MS, closes=[7404.0, 7407.4]),
        ],
    )


def test_lineage(spark, folder):
    lineage_df = registry.lineage(spark, folder)
    columns = (
        "position",
        "guess_id",
        "model_id",
        "config_id",
        "identifier",
        "step_count",
    )
    expected = [(1, 21, 11, 1, "up__1", 3), (2, 20, 10, 1, "up__1", 2)]
    assert_same_rows(lineage_df.select(*columns), expected)


def test_model_cards(spark, folder):
    cards_df = registry.model_cards(spark, folder)
    assert_same_rows(
        cards_df.select(
            "position", "config_id", "model_id", "name", "layers", "error_rates"
        ),
        [
            (1, 2, None, None, "6 4", []),
            (2, 1, 11, "up", "3", [0.5]),
            (3, 1, 10, "up", "3", [1 / 11, 1 / 12]),
        ],
    )


def test_model_explorer(spark, folder):
    page = collect_rows_by_key(scoring.model_explorer(spark, folder), "identifier")[
        "up__1"
    ]
    assert list(page.values())[2:] == [
        *(MINUTES, [7400.005, 7430.0, 7000.0, 7383.0, 7500.0]),
        *([MINUTES[0], MINUTES[1], MINUTES[3]], [7404.0, 7420.0, 7380.0]),
        *(11, "<svg>11</svg>"),
    ]


def test_model_by_identifier(spark, folder):
    result_df = scoring.model_by_identifier(spark, folder, "upXY1")
    assert_same_rows(
        result_df.select("series", "model_id", "step", "time", "close"),
        [
            ("guessed", 12, 0, MINUTES[2], 7000.0),
            ("guessed", 12, 1, MINUTES[3], 7383.0),
            ("guessed", 12, 2, MINUTES[4], 7500.0),
            ("actual", None, None, MINUTES[3], 7380.0),
        ],
    )


def test_forecast_error(spark, folder):
    assert_same_rows(
        scoring.forecast_error(spark, folder).filter("guess_id > 20").drop("symbol"),
        [(21, 3, 1, 3.0, 3.0, 3 / 7380), (22, 2, 2, 6.3, 12.6 / 2**0.5, 6.3 / 7420)],
    )


def test_forecast_price_table(spark, folder):
    prices_df = scoring.forecast_price_table(spark, folder, "up__1").filter("step = 0")
    assert_same_rows(
        prices_df.select("model_id", "time_of_day", "close"),
        [(10, "19:00:00", Decimal("7400.01")), (11, "19:02:00", Decimal("7000.00"))],
    )


def test_paper_trades(spark, folder):
    profit = Decimal("12.6")
    assert_same_rows(
        scoring.paper_trade_forecasts(spark, folder).drop("symbol"),
        [
            (20, 7430.0, 7400.0, "closed", 7420.0, profit, profit),
            (21, 7500.0, 7380.0, "open", None, None, profit),
            (22, 7407.4, 7400.0, "skipped", None, None, profit),
        ],
    )


def test_recent_legacy_candles(spark, folder):
    candles_df = market.recent_candles_as_written(spark, folder, as_of=MINUTES[4])
    assert_same_rows(
        candles_df.select("chart", "position", "open", "close", "differs"),
        [
            ("hour", 1, 7380.0, 7401.0, True),
            ("minute", 1, 7380.0, 7380.0, False),
            ("minute", 2, 7420.0, 7404.0, True),
            ("minute", 3, 7405.0, 7401.0, True),
        ],
    )


def test_live_dashboard(spark, folder):
    (panel,) = live.live_dashboard(spark, folder).collect()
    assert panel[:3] == ("AAA", 9, Decimal("6"))
    assert panel[3:5] == (Decimal("44395.35"), Decimal("4932.82"))
    assert panel.direction == "down"


def test_form_to_model_page_builds_cards_and_pages_incrementally(spark, tmp_path):
    base_form = {
        "submitted_at": AS_OF,
        "symbol": "AAA",
        "model_name": "new",
        "learn_rate": "2",
    }
    base_form |= {"error_thresh": "0", "iterations": "3", "hidden_layers": "3,2"}
    overrides = [{}, {"iterations": "many"}, {"symbol": "UNTRADED"}]
    forms = [
        base_form | override | {"request_id": index}
        for index, override in enumerate(overrides)
    ]
    ticks = make_sine_wave_ticks(30, end_ms=NOW_MS + 2 * MINUTE_MS)
    output_dir = str(tmp_path / "registry")
    for count in (2, 3):
        data_dir = write_tables(
            tmp_path / f"data-{count}",
            config_requests=forms[:count],
            trade_ticks=ticks,
            train_ops=[config(7, train=False, identifier="new__0")],
            models=[model(1, make_serialized_network(), identifier="new__0")],
            guesses=[make_forecast(1, make_serialized_network(), NOW_MS)],
        )
        rows = collect_rows_by_key(
            training.form_to_model_page(spark, data_dir, output_dir), "request_id"
        )

    trained, rejected, failed = (rows[index] for index in range(3))
    assert list(rejected.values()) == [1, "rejected"] + [None] * 12
    expected_card = [2, "failed", 9, "UNTRADED", "new__2", "new", "3 2", [], 1]
    assert list(failed.values()) == expected_card + [None] * 5
    assert (trained["status"], trained["config_id"], trained["position"]) == (
        "trained",
        8,
        2,
    )
    assert trained["identifier"] != "new__0"
    candles = [
        dict.fromkeys(["open", "high", "low", "close"], row["price"]) for row in ticks
    ]
    closes = [step[3] for step in Network(trained["model"]).forecast(candles, 7800.0)]
    assert trained["guessed_closes"] == approx(closes)
    assert trained["actual_closes"] == [row["price"] for row in ticks[-2:]]

    lineage_df = model_pages.build_lineage_report(Registry(spark, output_dir)).select(
        "guess_id", "model_id", "config_id"
    )
    assert_same_rows(lineage_df, [(1, 1, 7), (2, 2, 8)])
    assert (
        scoring.model_by_identifier(
            spark, data_dir, trained["identifier"], output_dir
        ).count()
        == 12
    )
