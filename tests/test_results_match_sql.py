"""Tests that every query expressible in SQL returns the same result as its reference SQL."""

import pytest

from candlewick.plans import (
    ingest,
    ingest_sql,
    live,
    live_sql,
    market,
    market_sql,
    quality,
    quality_sql,
    registry,
    registry_sql,
    scoring,
    scoring_sql,
)
from tests.support import assert_matches_sql

SQL_DEFINITIONS = {
    ingest.collect_feed: ingest_sql.COLLECTED_RECORDS,
    ingest.load_landed_files: ingest_sql.LOADED_RECORDS,
    ingest.trades_view: ingest_sql.TYPED_TRADES,
    ingest.build_trade_store: ingest_sql.STORED_TRADES_BY_DATE,
    ingest.merge_new_trades: ingest_sql.MERGED_TRADES_BY_DATE,
    ingest.raw_to_candle_tables: ingest_sql.RAW_CANDLES,
    ingest.feed_to_candles: ingest_sql.FEED_CANDLES,
    ingest.adhoc_sql_export: ingest_sql.TRADES_AT_EXTREMES,
    quality.landed_file_audit: quality_sql.FILE_AUDIT,
    quality.rejected_payloads: quality_sql.REJECTED_PAYLOADS,
    quality.dedupe_trades: quality_sql.DEDUPLICATED_TICKS,
    quality.trade_id_gaps: quality_sql.ID_GAPS,
    quality.ingest_lag: quality_sql.HOURLY_LAG,
    market.candles_minute: market_sql.MINUTE_CANDLES,
    market.candles_hour: market_sql.HOUR_CANDLES,
    market.candles_day: market_sql.DAY_CANDLES,
    market.candles_as_written: market_sql.LEGACY_CANDLES,
    market.recent_candles_hour: market_sql.RECENT_HOUR_CANDLES,
    market.recent_candles_minute: market_sql.RECENT_MINUTE_CANDLES,
    market.recent_candles_as_written: market_sql.RECENT_LEGACY_CANDLES,
    market.regroup_candles: market_sql.REGROUPED_CANDLES,
    market.candles_between: market_sql.CANDLES_IN_RANGE,
    market.candle_body: market_sql.CANDLE_BODIES,
    market.bar_rollup: market_sql.HOUR_AND_DAY_BARS,
    market.volume_minute: market_sql.RECENT_MINUTE_VOLUMES,
    market.volume_hour: market_sql.RECENT_HOUR_VOLUMES,
    market.candle_chart_series: market_sql.CANDLE_CHARTS,
    market.volume_chart_series: market_sql.VOLUME_CHARTS,
    market.day_stats: market_sql.DAY_STATS,
    market.rolling_day_stats: market_sql.ROLLING_DAY_STATS,
    market.dashboard_refresh: market_sql.DASHBOARD_REPORTS,
    market.trade_counts: market_sql.TRADE_COUNTS,
    market.trade_tape: market_sql.TRADE_TAPE,
    market.running_totals: market_sql.RUNNING_TOTALS,
    market.tick_direction: market_sql.TICK_DIRECTIONS,
    live.live_totals: live_sql.FEED_TOTALS,
    live.live_last_trade: live_sql.LAST_TRADES,
    live.live_tape: live_sql.FEED_TAPE,
    live.live_ticks: live_sql.FEED_TICKS,
    live.live_dashboard: live_sql.LIVE_PANEL,
    live.live_candles: live_sql.ON_TIME_CANDLES,
    live.late_candle_refresh: live_sql.REFRESHED_CANDLES,
    live.live_dedupe: live_sql.DISTINCT_TRADES,
    live.live_volume_bars: live_sql.RAW_VOLUME_BARS,
    live.live_forecast_error: live_sql.FORECAST_SCORES,
    registry.create_registry: registry_sql.REGISTRY_SUMMARY,
    registry.mark_trained: registry_sql.QUEUE_AFTER_RUNS,
    registry.config_history: registry_sql.CONFIG_HISTORY,
    registry.config_by_id: registry_sql.CONFIG_BY_ID,
    registry.next_configs: registry_sql.QUEUE_HEADS,
    registry.registry_audit: registry_sql.CONFIG_STATES,
    registry.parse_train_log: registry_sql.PROGRESS_VALUES,
    registry.model_cards: registry_sql.MODEL_CARDS,
    registry.model_inventory: registry_sql.MODEL_INVENTORY,
    registry.lineage: registry_sql.LINEAGE,
    registry.model_for_config: registry_sql.LATEST_MODEL_PER_CONFIG,
    registry.model_detail: registry_sql.MODEL_DETAILS,
    registry.error_curve: registry_sql.ERROR_CURVES,
    scoring.flatten_forecast: scoring_sql.LABELLED_STEPS,
    scoring.forecast_price_table: scoring_sql.DISPLAYED_PRICES,
    scoring.actuals_for_forecast: scoring_sql.CANDLES_IN_FORECAST_SPANS,
    scoring.model_explorer: scoring_sql.MODEL_PAGES,
    scoring.forecast_vs_actual: scoring_sql.STEPS_WITH_ACTUALS,
    scoring.forecast_error: scoring_sql.FORECAST_ERRORS,
    scoring.forecast_error_by_step: scoring_sql.ERRORS_BY_STEP,
    scoring.model_leaderboard: scoring_sql.LEADERBOARD,
    scoring.model_by_identifier: scoring_sql.FIRST_NAMED_MODEL,
    scoring.paper_trade_forecasts: scoring_sql.PAPER_TRADES,
}


@pytest.mark.parametrize("query", SQL_DEFINITIONS, ids=lambda query: query.__name__)
def test_result_matches_sql(spark, data, query):
    assert_matches_sql(query(spark, data.path), data, SQL_DEFINITIONS[query])
