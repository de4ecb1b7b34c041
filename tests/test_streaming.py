"""Tests for streaming jobs under restarts, replayed batches and late-arriving data."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from candlewick.functions.clock import HOUR_MS, MINUTE_MS
from candlewick.jobs.registry import Registry
from candlewick.operators.bars import build_minute_prices
from candlewick.plans import ingest_sql, live_sql, quality_sql
from candlewick.plans.defaults import AS_OF
from candlewick.sources import landing
from candlewick.sources.replay import Replay
from candlewick.sources.store import Table
from candlewick.sources.tables import read_table, stream_table
from candlewick.streaming import candles, forecasts, ingest, panel, scores
from tests.brute_force import Network
from tests.samples import (
    GOLDEN_START,
    GOLDEN_TICKS,
    NOW_MS,
    config,
    create_input_df,
    make_forecast,
    message,
    model,
    make_serialized_network,
    record,
    make_tick,
    make_sine_wave_ticks,
)
from tests.support import assert_matches_sql, assert_same_rows, crash_after

ARRIVAL_TIME_COLUMNS = {
    "feed_messages": "received_at",
    "trade_ticks": "loaded_at",
    "raw_trades": "loaded_at",
}


def create_replay(spark, data, table, base_dir: Path, num_batches=2) -> Replay:
    return Replay(
        read_table(spark, data.path, table),
        ARRIVAL_TIME_COLUMNS[table],
        str(base_dir / "input"),
        num_batches,
    )


def run_with_crash_recovery(replay: Replay, job_factory, writes=1):
    """Run two batches with a new job instance for each, crashing and retrying the second."""
    replay.release()
    assert not job_factory().catch_up(replay.stream).isEmpty()
    replay.release()
    with crash_after(Table, "append", writes):
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            job_factory().catch_up(replay.stream)
    return job_factory().catch_up(replay.stream)


def make_feed_rows(messages, received_at=AS_OF):
    return [
        {"message_id": i, "received_at": received_at, "message": text}
        for i, text in enumerate(messages)
    ]


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (ingest.Collector, "feed_messages", ingest_sql.COLLECTED_RECORDS),
        (panel.LiveTotals, "feed_messages", live_sql.FEED_TOTALS),
        (panel.LiveLastTrade, "feed_messages", live_sql.LAST_TRADES),
        (panel.LiveTape, "feed_messages", live_sql.FEED_TAPE),
        (panel.LiveTickDirections, "feed_messages", live_sql.FEED_TICKS),
        (panel.LiveDashboard, "feed_messages", live_sql.LIVE_PANEL),
        (candles.LiveCandles, "trade_ticks", live_sql.ON_TIME_CANDLES),
        (candles.CandleRefresh, "trade_ticks", live_sql.REFRESHED_CANDLES),
        (candles.LiveDeduplicator, "trade_ticks", live_sql.DISTINCT_TRADES),
        (candles.LiveVolumeBars, "raw_trades", live_sql.RAW_VOLUME_BARS),
        (scores.LiveForecastError, "trade_ticks", live_sql.FORECAST_SCORES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_interrupted_batch_is_processed_exactly_once(
    spark, odd_data, tmp_path, job_type, table, statement
):
    needs_forecasts = job_type is scores.LiveForecastError
    extra_args = (
        [lambda: read_table(spark, odd_data.path, "guesses")] if needs_forecasts else []
    )
    replay = create_replay(spark, odd_data, table, tmp_path)
    result_df = run_with_crash_recovery(
        replay, lambda: job_type(spark, str(tmp_path / "job"), *extra_args)
    )
    assert_matches_sql(result_df, odd_data, statement)


def test_forecast_refresh_output_is_unchanged_after_crash_recovery(
    spark, odd_data, tmp_path
):
    def create_job(subdir):
        models_df = read_table(spark, odd_data.path, "models")
        return forecasts.LiveForecastRefresh(
            spark, str(tmp_path / subdir), lambda: models_df
        )

    single_batch_df = create_job("whole").catch_up(
        stream_table(spark, odd_data.path, "trade_ticks")
    )
    replay = create_replay(spark, odd_data, "trade_ticks", tmp_path)
    assert_same_rows(
        run_with_crash_recovery(replay, lambda: create_job("crashed")), single_batch_df
    )


def test_live_train_queue_output_is_unchanged_after_crash_recovery(spark, tmp_path):
    configs_df = create_input_df(
        spark, "train_ops", [config(1, days_ago=9), config(2), config(3, norm=0.0)]
    )
    history_df = build_minute_prices(
        create_input_df(spark, "trade_ticks", make_sine_wave_ticks(30))
    )

    def create_job(subdir):
        return forecasts.LiveTrainQueue(
            spark, str(tmp_path / subdir), lambda: history_df, AS_OF
        )

    single_batch_df = create_job("whole").backfill(
        configs_df, "created_at", min_batches=1
    )
    replay = Replay(configs_df, "created_at", str(tmp_path / "input"), 2)
    recovered_df = run_with_crash_recovery(
        replay, lambda: create_job("crashed"), writes=2
    )
    columns = ("config_id", "status", "model_id", "model", "final_error", "steps")
    assert_same_rows(recovered_df.select(*columns), single_batch_df.select(*columns))


def test_market_data_pipeline_runs_stages_concurrently_and_resumes(
    spark, odd_data, tmp_path
):
    replay = create_replay(spark, odd_data, "feed_messages", tmp_path)
    pipeline = ingest.MarketDataPipeline(spark, str(tmp_path / "path"))
    replay.release()
    for query in pipeline.start(replay.stream, "0 seconds", "0 seconds"):
        query.processAllAvailable()
        query.stop()
    assert not pipeline.candles.read().isEmpty()
    replay.release()
    result_df = ingest.MarketDataPipeline(spark, str(tmp_path / "path")).catch_up(
        replay.stream
    )
    assert_matches_sql(
        result_df.drop("grain", "last_loaded_at"), odd_data, ingest_sql.FEED_CANDLES
    )


def test_landing_preserves_valid_messages_and_quarantines_invalid_ones(spark, tmp_path):
    row = GOLDEN_TICKS[0]
    valid_messages = [
        message(row, copy={"trade": 1}),
        message(row).replace(",", ",\r\n"),
        " 7 ",
    ]
    feed_df = create_input_df(
        spark, "feed_messages", make_feed_rows([*valid_messages, None, "pong"])
    )
    replay = Replay(feed_df, "received_at", str(tmp_path / "input"))
    replay.release()
    pipeline = ingest.MarketDataPipeline(spark, str(tmp_path / "path"))
    assert pipeline.catch_up(replay.stream).first().trades == 2
    assert_same_rows(
        pipeline.loader.read().select("payload"),
        [(record(text),) for text in valid_messages],
    )
    assert_same_rows(
        pipeline.collector.set_aside.read().select("message"), [(None,), ("pong",)]
    )


def test_high_volume_window_is_split_into_files_near_size_limit(spark, tmp_path):
    feed_df = create_input_df(
        spark, "feed_messages", make_feed_rows(map(message, make_sine_wave_ticks(2000)))
    )
    collector = ingest.Collector(spark, str(tmp_path), file_bytes=50_000)
    assert collector.backfill(feed_df, "received_at").count() == 2000
    file_sizes = [path.stat().st_size for path in (tmp_path / "landing").rglob("*.txt")]
    assert len(file_sizes) > 4
    assert all(35_000 < size < 57_000 for size in file_sizes)


@pytest.mark.parametrize(
    "root", ["", "viewfs://shared/disk"], ids=["mounted", "hadoop only"]
)
def test_loader_ingests_only_new_files_and_quarantines_malformed_records(
    spark, tmp_path, root
):
    records = [record(message(row)) for row in GOLDEN_TICKS]
    intact_file = {"file_name": "first", "body": "".join(records)}
    # Deliberately truncate the first and last records.
    truncated_file = {"file_name": "second", "body": "\r\n".join(records)[20:-20]}
    landing_dir = f"{root}{tmp_path}/landing"
    loader = ingest.Loader(spark, f"{root}{tmp_path}/loader")
    for files in ([intact_file], [intact_file, truncated_file, truncated_file]):
        landing.deliver_files(
            create_input_df(spark, "landed_files", files), landing_dir
        )
        raw_df = loader.load(landing_dir)
    assert_same_rows(raw_df.groupBy("file_name").count(), [("first", 9), ("second", 7)])
    assert_same_rows(
        loader.quarantine.read().select("file_name", "payload"),
        [("second", records[0][20:]), ("second", records[-1][:-20])],
    )


def test_every_raw_row_is_stored_or_quarantined(spark, odd_data, tmp_path):
    store = ingest.TradeStore(spark, str(tmp_path))
    stored_df = store.catch_up(stream_table(spark, odd_data.path, "raw_trades"))
    raw_df = read_table(spark, odd_data.path, "raw_trades")
    assert stored_df.count() + store.quarantine.read().count() == raw_df.count()
    assert_matches_sql(store.quarantine.read(), odd_data, quality_sql.REJECTED_PAYLOADS)


@pytest.mark.parametrize(
    ("job_type", "low"),
    [(candles.LiveCandles, 7400.0), (candles.CandleRefresh, 7390.0)],
)
def test_very_late_trade_is_dropped_or_updates_its_candle(
    spark, tmp_path, job_type, low
):
    rows = [dict(row) for row in GOLDEN_TICKS[:6]]
    rows[3]["loaded_at"] += timedelta(days=2)
    result_df = job_type(spark, str(tmp_path)).backfill(
        create_input_df(spark, "trade_ticks", rows), "loaded_at"
    )
    assert {(row.time, row.low) for row in result_df.collect()} == {(GOLDEN_START, low)}


def test_live_candles_evicts_closed_windows_from_state(spark, tmp_path):
    replay = Replay(
        create_input_df(spark, "trade_ticks", make_sine_wave_ticks(400)),
        "loaded_at",
        str(tmp_path),
        4,
    )
    job = candles.LiveCandles(spark, str(tmp_path / "job"))
    query = job.start(replay.stream, every="0 seconds")
    replay.feed(query)
    state_row_counts = [
        state.numRowsTotal
        for batch in query.recentProgress
        for state in batch.stateOperators
    ]
    assert job.read().count() == 400
    assert 100 <= max(state_row_counts) < 115


def test_forecasts_refresh_only_for_symbols_whose_latest_candles_changed(
    spark, tmp_path
):
    rows = make_sine_wave_ticks(5) + make_sine_wave_ticks(5, symbol="BBB")
    rows += [make_tick(9, NOW_MS - MINUTE_MS, 1.0, lag_ms=HOUR_MS)]
    rows += [make_tick(9, NOW_MS - 5 * MINUTE_MS, 1.0, symbol="BBB", lag_ms=HOUR_MS)]
    models_df = create_input_df(
        spark,
        "models",
        [
            model(1, make_serialized_network()),
            model(2, make_serialized_network(), "BBB"),
        ],
    )
    job = forecasts.LiveForecastRefresh(
        spark, str(tmp_path), lambda: models_df, context=3
    )
    assert (
        job.backfill(
            create_input_df(spark, "trade_ticks", rows), "loaded_at", 2
        ).count()
        == 20
    )
    refreshed_df = spark.read.parquet(f"{tmp_path}/forecasts/batch=1")
    assert_same_rows(refreshed_df.select("symbol"), [("AAA",)])


def test_file_with_old_modification_time_is_loaded_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    loader = ingest.Loader(spark, str(tmp_path / "loader"))
    landing_dir.mkdir()
    for name, days_old in [("fresh", 0), ("old", 30), ("old", 30)]:
        (landing_dir / name).write_text(record(message(GOLDEN_TICKS[0])))
        os.utime(landing_dir / name, (time.time() - days_old * 86_400,) * 2)
        raw_df = loader.load(str(landing_dir))
    assert_same_rows(raw_df.select("file_name"), [("fresh",), ("old",)])


def test_backfill_ingests_new_source_rows_on_rerun(spark, tmp_path):
    for rows in (GOLDEN_TICKS[4:], GOLDEN_TICKS + GOLDEN_TICKS[-1:]):
        job = candles.CandleRefresh(spark, str(tmp_path), grains=["hour"])
        result_df = job.backfill(
            create_input_df(spark, "trade_ticks", rows), "loaded_at", min_batches=1
        )
        assert result_df.first().trades == len(rows)


def test_order_dependent_job_rejects_out_of_order_backfill(spark, tmp_path):
    job = candles.LiveCandles(spark, str(tmp_path))
    job.backfill(
        create_input_df(spark, "trade_ticks", GOLDEN_TICKS[4:]),
        "loaded_at",
        min_batches=1,
    )
    with pytest.raises(ValueError, match="new output folder"):
        job.backfill(create_input_df(spark, "trade_ticks", GOLDEN_TICKS), "loaded_at")


def test_models_and_forecasts_saved_between_batches_are_used_and_scored(
    spark, tmp_path
):
    ticks = make_sine_wave_ticks(20)
    model_rows = [model(1, make_serialized_network())]
    forecast_rows = []
    replay = Replay(
        create_input_df(spark, "trade_ticks", ticks),
        "loaded_at",
        str(tmp_path / "input"),
        2,
    )
    refresh_job = forecasts.LiveForecastRefresh(
        spark,
        str(tmp_path / "refresh"),
        lambda: create_input_df(spark, "models", model_rows),
    )
    error_job = scores.LiveForecastError(
        spark,
        str(tmp_path / "error"),
        lambda: create_input_df(spark, "guesses", forecast_rows),
    )
    while replay.release():
        refreshed_df, scored_df = refresh_job.catch_up(
            replay.stream
        ), error_job.catch_up(replay.stream)
        model_rows.append(model(2, make_serialized_network(seed=1), days_ago=0))
        forecast_rows.append(
            make_forecast(5, None, ticks[0]["trade_ms"], closes=[103.0])
        )
    assert {row.model_id for row in refreshed_df.collect()} == {2}
    assert_same_rows(scored_df.select("guess_id", "matched", "mae"), [(5, 1, 3.0)])


def test_new_registry_model_uses_only_trades_loaded_by_its_creation_time(
    spark, tmp_path
):
    ticks = make_sine_wave_ticks(130, end_ms=NOW_MS + 10 * MINUTE_MS)
    serialized_network = make_serialized_network()
    late_tick = make_tick(999, NOW_MS - 5 * MINUTE_MS, 500.0, lag_ms=6 * MINUTE_MS)
    replay = Replay(
        create_input_df(spark, "trade_ticks", [*ticks, late_tick]),
        "loaded_at",
        f"{tmp_path}/in",
        1,
    )
    replay.release()
    registry = Registry(spark, str(tmp_path / "registry"))
    job = scores.LiveRegistryScoring(spark, str(tmp_path / "job"))
    job.follow(replay.stream, registry).awaitTermination()
    registry.start_from(
        models=create_input_df(
            spark, "models", [model(1, serialized_network, days_ago=0)]
        )
    )
    with crash_after(Table, "append", 3), pytest.raises(StreamingQueryException):
        job.follow(replay.stream, registry).awaitTermination()
    job.follow(replay.stream, registry).awaitTermination()

    history = [
        dict.fromkeys(["open", "high", "low", "close"], row["price"])
        for row in ticks[:120]
    ]
    closes = [step[3] for step in Network(serialized_network).forecast(history, 100.0)]
    abs_errors = [
        abs(close - row["price"])
        for close, row in zip(closes, ticks[120:], strict=True)
    ]
    mae = sum(abs_errors) / 10
    assert_same_rows(job.read(), [("model", 1, "AAA", closes, 10, mae)])
