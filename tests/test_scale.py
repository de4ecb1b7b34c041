"""Scalability tests for large, skewed data: balanced tasks, partial aggregation and scan pruning."""

import re
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.functions.options import default_options
from candlewick.jobs.trade_history import TradeHistory
from candlewick.operators import bars, forecasting, ordering, training
from candlewick.operators.joins import grouped_salted_join, salted_join, tiled_join
from candlewick.plans import ingest, market, quality, registry, scoring
from candlewick.plans.defaults import AS_OF
from candlewick.sources.tables import read_table, stream_table
from candlewick.streaming.candles import LiveDeduplicator
from candlewick.streaming.ingest import TradeStore
from tests.samples import (
    NOW_MS,
    make_serialized_network,
    make_sine_wave_ticks,
    write_tables,
)
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(rows):
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so small data still spans many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def get_plan_nodes(plan: str) -> list[str]:
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


@pytest.mark.parametrize(
    ("block_bits", "limit"),
    [(4, 1000), (4, 50), (0, 160), (None, 1000)],
    ids=["even blocks", "too large", "too many", "no guess"],
)
def test_running_columns_match_sequential_computation_per_group(
    uncoalesced, block_bits, limit
):
    values_by_key = {"hot": sorted([*range(200), *[77] * 150]), "rare": [5]}
    df = uncoalesced.createDataFrame(
        [(key, value) for key in values_by_key for value in values_by_key[key]],
        "key string, value long",
    )
    nullable_value = F.when(F.col("value") % 3 > 0, F.col("value"))
    result_df = ordering.with_running_columns(
        df.repartition(5),
        ["key"],
        ["value"],
        sums={"total": F.col("value")},
        previous={"before": nullable_value},
        block=None if block_bits is None else F.shiftright("value", block_bits),
        max_block_rows=limit,
    )
    expected = [
        (
            key,
            value,
            index + 1,
            total,
            group[index - 1] if index and group[index - 1] % 3 else None,
        )
        for key, group in values_by_key.items()
        for index, (value, total) in enumerate(
            zip(group, accumulate(group), strict=True)
        )
    ]
    assert_same_rows(result_df, expected)


def test_global_row_number_spans_partitions_without_window(uncoalesced, plan_of):
    numbered_df = ordering.with_global_row_number(
        uncoalesced.range(500), [F.desc("id")], start=7
    )
    assert_same_rows(numbered_df, [(499 - index, 7 + index) for index in range(500)])
    assert "Window" not in plan_of(numbered_df)


def test_skewed_sort_key_is_split_across_range_blocks(uncoalesced):
    skewed_df = uncoalesced.range(9000, numPartitions=9).select(
        F.least("id", F.lit(1)).alias("value")
    )
    block_sizes_df = (
        ordering.with_range_blocks(skewed_df, ["value"]).groupBy("_block").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 2000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(uncoalesced, how):
    skewed_df = uncoalesced.range(3000).selectExpr(
        "if(id < 2900, 0, nullif(id, 2950)) AS key", "id"
    )
    tags = [(0, "a"), (0, "b"), (2999, "c"), (None, "d")]
    tags_df = uncoalesced.createDataFrame(tags, "key long, tag string")
    joined_df = salted_join(
        skewed_df, tags_df, ["key"], salt=["id"], how=how, costly=True
    )
    assert_same_rows(joined_df, skewed_df.join(tags_df, "key", how))
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 2000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_grouped_salted_join_matches_plain_join_and_colocates_adjacent_rows(
    uncoalesced, how
):
    skewed_df = uncoalesced.range(3000).selectExpr(
        "if(id < 2900, 0, nullif(id, 2950)) AS key", "id"
    )
    tags_df = uncoalesced.createDataFrame(
        [(0, "a"), (2999, "b"), (None, "c")], "key long, tag string"
    )
    joined_df = grouped_salted_join(skewed_df, tags_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, skewed_df.join(tags_df, "key", how))
    partition_by_id = dict(joined_df.select("id", F.spark_partition_id()).collect())
    assert len(set(partition_by_id.values())) > 4
    assert (
        sum(
            partition_by_id[row_id] != partition_by_id[row_id - 1]
            for row_id in range(1, 2900)
        )
        < 290
    )


@pytest.mark.parametrize("hot_rows", [(2000, 1), (1, 2000), (90, 90)])
def test_tiled_join_matches_plain_join_and_handles_skew_on_either_side(
    uncoalesced, hot_rows
):
    left_df, right_df = (
        uncoalesced.range(-5, count).selectExpr(
            "nullif(least(id, 0), -1) AS key", f"id AS {name}"
        )
        for name, count in zip("ab", hot_rows, strict=True)
    )
    joined_df = tiled_join(
        left_df, right_df, ["key"], salts=(["a"], ["b"]), tile_rows=10
    )
    expected = left_df.join(right_df, "key").collect()
    assert_same_rows(joined_df, expected)
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < len(expected) / 5


@pytest.mark.parametrize(
    "query", [market.day_stats, quality.dedupe_trades, quality.ingest_lag]
)
def test_trades_are_partially_aggregated_before_single_shuffle(
    spark, odd_data, plan_of, query
):
    nodes = get_plan_nodes(plan_of(query(spark, odd_data.path)))
    assert nodes.count("Exchange") == 1
    assert nodes[nodes.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize("query", [market.candles_minute, market.candles_as_written])
def test_trades_are_aggregated_into_bars_before_any_sort_or_shuffle(
    spark, odd_data, plan_of, query
):
    nodes = get_plan_nodes(plan_of(query(spark, odd_data.path)))
    assert nodes[: nodes.index("Exchange")] == [
        "Scan",
        "Filter",
        "Project",
        "HashAggregate",
    ]
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, 2)


def test_time_filter_and_projection_are_pushed_down(spark, odd_data, plan_of):
    plan = plan_of(market.volume_minute(spark, odd_data.path))
    assert f"GreaterThanOrEqual(trade_ms,{NOW_MS - 86_400_500})" in plan
    assert (
        "ReadSchema: struct<symbol:string,price:double,quantity:double,trade_ms:bigint>"
        in plan
    )
    assert "SortAggregate" not in plan


def test_time_filter_prunes_trade_store_date_partitions(
    spark, odd_data, plan_of, tmp_path
):
    raw_stream = stream_table(spark, odd_data.path, "raw_trades")
    stored_df = TradeStore(spark, str(tmp_path)).catch_up(raw_stream)
    day_df = bars.filter_by_trade_time(stored_df, 1710028800000, 1710115200000)
    assert re.search(
        r"PartitionFilters: .*>= 2024-03-10.*<= 2024-03-10", plan_of(day_df)
    )
    assert_same_rows(day_df, stored_df.where("trade_date = DATE '2024-03-10'"))


@pytest.mark.parametrize(
    "query", [ingest.trades_view, quality.rejected_payloads, quality.landed_file_audit]
)
def test_json_is_parsed_once_without_python_udfs(spark, odd_data, plan_of, query):
    plan = plan_of(query(spark, odd_data.path))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("query", [scoring.flatten_forecast, registry.registry_audit])
def test_serialized_models_are_hashed_once_per_scan_and_never_shuffled(
    spark, odd_data, plan_of, query
):
    plan = plan_of(query(spark, odd_data.path))
    assert plan.count("sha2(") == len(re.findall(r"ReadSchema: .*\bmodel:string", plan))
    assert not re.search(r"Exchange\nInput .*\bmodel#", plan)


def rows_scanned(rows) -> int:
    """Execute a shuffle-free plan and return the number of rows read by its file scan."""
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def create_dense_ticks_df(spark, count):
    return spark.range(count, numPartitions=1).selectExpr(
        *("'AAA' AS symbol", "id * 64 AS trade_id", f"{NOW_MS} + id AS trade_ms"),
        *("1D AS price", "1D AS quantity", "TIMESTAMP_NTZ '2024-03-12' AS loaded_at"),
    )


def test_rows_scanned_for_small_batch_do_not_scale_with_history_size(spark, tmp_path):
    batch_df = create_dense_ticks_df(spark, 10)
    scan_counts = []
    for count in (50_000, 500_000):
        history = TradeHistory(spark, f"{tmp_path}/history-{count}")
        history.merge(create_dense_ticks_df(spark, count), "test")
        deduplicator = LiveDeduplicator(spark, f"{tmp_path}/dedupe-{count}")
        deduplicator.write_batch(
            deduplicator.transform(create_dense_ticks_df(spark, count)), 0
        )
        lookup_dfs = [
            history.ids_around(batch_df),
            deduplicator.stored_around(deduplicator.transform(batch_df)),
        ]
        scan_counts.append(list(map(rows_scanned, lookup_dfs)))
    assert all(
        0 < large_scan <= 2 * small_scan
        for small_scan, large_scan in zip(*scan_counts, strict=True)
    )


def test_old_trades_are_read_only_for_symbols_that_lack_recent_candles(spark, tmp_path):
    rows = make_sine_wave_ticks(3000) + make_sine_wave_ticks(
        150, NOW_MS - 40 * 86_400_000, symbol="STOPPED"
    )
    rows += make_sine_wave_ticks(150, step_ms=3 * 3_600_000, symbol="RARE")
    ticks_df = read_table(
        spark, write_tables(tmp_path, trade_ticks=rows), "trade_ticks"
    )
    prices_df = bars.get_latest_minute_prices(ticks_df, ticks_df, 100, AS_OF)
    assert_same_rows(
        bars.get_latest_bars(prices_df, 100),
        bars.get_latest_bars(bars.build_minute_prices(ticks_df), 100),
    )
    assert prices_df.where("symbol = 'AAA'").count() == 400


def test_scoring_pushes_down_forecast_time_range_and_symbols(spark, odd_data, plan_of):
    plan = plan_of(scoring.forecast_error(spark, odd_data.path))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(trade_ms,.*In\(symbol", plan)


def test_duplicates_are_removed_above_broadcast_limit(spark, odd_data, monkeypatch):
    expected_df = quality.dedupe_trades(spark, odd_data.path)
    monkeypatch.setattr("candlewick.operators.quality.MAX_BROADCAST_ROWS", 0)
    assert_same_rows(quality.dedupe_trades(spark, odd_data.path), expected_df)


@pytest.mark.parametrize(("setting", "most_rows"), [("64MB", 12), ("1m", 3)])
def test_training_limits_series_per_arrow_batch(uncoalesced, setting, most_rows):
    @F.pandas_udf("int")
    def get_batch_size(prices: pd.Series) -> pd.Series:
        return pd.Series([len(prices)] * len(prices))

    uncoalesced.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", setting)
    prices = F.array_repeat(F.col("id") + 1.0, 4 * training.TRAINING_CANDLES)
    columns = {"prices": prices, "ops": default_options(hidden_layers=[1])}
    jobs_df = uncoalesced.range(30, numPartitions=1).withColumns(columns)
    fits = (
        training.with_fit(jobs_df, F.col("id"))
        .select("model", get_batch_size("prices"))
        .collect()
    )
    assert sum(model is not None for model, _ in fits) == 30
    assert max(batch_size for _, batch_size in fits) <= most_rows


def test_packed_forecast_is_null_for_missing_model_and_nan_values(spark):
    rows = [
        (None, None),
        (make_serialized_network(), [float("nan")] * 4),
        (make_serialized_network(), [1.0] * 4),
    ]
    input_df = spark.createDataFrame(
        rows, "model string, prices array<double>"
    ).coalesce(1)
    input_cols = F.col("model"), F.lit(2.0), F.col("prices")
    closes = forecasting.predict_closes(*input_cols, F.lit([1]), F.lit(3))
    no_model_row, nan_row, valid_row = input_df.select(
        forecasting.predict(*input_cols, 3), closes
    ).collect()
    assert no_model_row == (None, None)
    assert nan_row == ([[None] * 4] * 3, [None])
    assert valid_row[1] == pytest.approx([valid_row[0][2][3]], rel=1e-12)
