"""Tests that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from pytest import approx

from candlewick.operators import quality as quality_operators
from candlewick.plans import quality
from candlewick.plans.shared_sql import TIMED_TICKS
from tests.support import collect_rows_by_key


def assert_quantile(estimate, values, quantile, rank_error):
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = rank_error * len(values) + 1
    assert min_rank <= max_rank, "the estimate is no observed value"
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_ingest_lag_quantiles(spark, data):
    results = collect_rows_by_key(
        quality.ingest_lag_quantiles(spark, data.path), "load_date"
    )
    expected_rows = data.rows("""
        SELECT loaded_at::DATE AS day, list(epoch_us(loaded_at) // 1000 - trade_ms) AS lags
        FROM trade_ticks WHERE trade_ms IS NOT NULL GROUP BY ALL""")
    assert len(results) == len(expected_rows)
    for expected in expected_rows:
        row = results[expected["day"]]
        assert row["deliveries"] == len(expected["lags"])
        for percentile in (50, 90, 99):
            assert_quantile(
                row[f"p{percentile}_ms"], expected["lags"], percentile / 100, 0.001
            )


def test_trade_rate_quantiles(spark, data):
    results = collect_rows_by_key(
        quality.trade_rate_quantiles(spark, data.path), "symbol"
    )
    expected_rows = data.rows(f"""
        SELECT symbol, list(trades) AS rates
        FROM (SELECT symbol, trade_time, count(*) AS trades FROM {TIMED_TICKS} GROUP BY ALL)
        GROUP BY ALL""")
    assert len(results) == len(expected_rows)
    for expected in expected_rows:
        row = results[expected["symbol"]]
        rates = expected["rates"]
        assert (row["active_seconds"], row["peak_rate"]) == (len(rates), max(rates))
        assert row["mean_rate"] == approx(sum(rates) / len(rates))
        for percentile in (50, 95, 99):
            assert_quantile(row[f"p{percentile}_rate"], rates, percentile / 100, 0.001)


def test_approx_daily_stats(spark, data):
    results = collect_rows_by_key(
        quality.approx_daily_stats(spark, data.path), "symbol", "trade_date"
    )
    expected_rows = data.rows(f"""
        SELECT symbol, trade_time::DATE AS day, count(*) AS deliveries,
               count(DISTINCT trade_id) AS distinct_trades,
               count(DISTINCT buyer_order_id) AS buy_orders,
               count(DISTINCT seller_order_id) AS sell_orders,
               list(price) FILTER (price IS NOT NULL) AS prices
        FROM {TIMED_TICKS} GROUP BY ALL""")
    assert len(results) == len(expected_rows)
    for expected in expected_rows:
        row = results[expected["symbol"], expected["day"]]
        assert row["deliveries"] == expected["deliveries"]
        for column in ("distinct_trades", "buy_orders", "sell_orders"):
            assert row[column] == approx(expected[column], rel=0.05, abs=3)
        if expected["prices"]:
            assert_quantile(row["median_price"], expected["prices"], 0.5, 0.01)
        else:
            assert row["median_price"] is None


def test_approx_daily_stats_handles_high_cardinality_and_all_null_columns(spark):
    ticks_df = spark.range(300_000, numPartitions=7).selectExpr(
        "'AAA' AS symbol",
        "id + 1 AS trade_ms",
        "id DIV 2 AS trade_id",
        "id % 5000 AS buyer_order_id",
        "bigint(NULL) AS seller_order_id",
        "double(id) AS price",
    )
    row = quality_operators.compute_approx_daily_stats(ticks_df).first()
    assert (row.distinct_trades, row.buy_orders) == approx((150_000, 5000), rel=0.05)
    assert row.sell_orders == 0
    assert row.median_price == approx(150_000, abs=3000)
