"""Tests for trade parsing, candles and trade tapes, using data that can be verified by hand."""

from datetime import timedelta
from itertools import combinations, product

from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.functions.clock import DAY_MS, MINUTE_MS
from candlewick.jobs.candle_tables import roll_up_minute_bars
from candlewick.operators import bars, messages, quality, reports, tape
from candlewick.plans.defaults import AS_OF
from tests.samples import (
    GOLDEN_START,
    GOLDEN_TICKS,
    NOW_MS,
    create_input_df,
    message,
    record,
    make_tick,
    make_sine_wave_ticks,
)
from tests.support import assert_same_rows

FIRST, SECOND, FOURTH = (
    GOLDEN_START + timedelta(minutes=offset) for offset in (0, 1, 3)
)


def create_raw_trades_df(spark, payloads):
    return create_input_df(
        spark,
        "raw_trades",
        [{"payload": payload, "loaded_at": AS_OF} for payload in payloads],
    )


def test_raw_record_is_parsed_into_typed_trade(spark):
    trade_message = message(GOLDEN_TICKS[5], m=False, M=True)
    second_59 = GOLDEN_START + timedelta(seconds=59)
    expected = (
        3,
        2,
        "trade",
        False,
        7404.0,
        0.15,
        7404 * 0.15,
        "AAA",
        6,
        SECOND,
        second_59,
    )
    assert_same_rows(
        messages.trades(create_raw_trades_df(spark, [record(trade_message)])),
        [expected],
    )


def test_values_of_wrong_type_are_rejected_not_coerced(spark):
    invalid_cases = [
        ({"t": 1.5}, "no_trade_id"),
        ({"t": True}, "no_trade_id"),
        ({"p": True}, "no_price"),
    ]
    invalid_cases += [
        ({"p": "NaN"}, "no_price"),
        ({"T": 2**63}, "no_time"),
        ({"T": []}, "no_time"),
    ]
    expected = [
        (record(message(GOLDEN_TICKS[0], **overrides)), reason)
        for overrides, reason in invalid_cases
    ]
    rejected_df = messages.get_rejected_payloads(
        create_raw_trades_df(spark, [payload for payload, _ in expected])
    )
    assert_same_rows(rejected_df.drop("loaded_at"), expected)


def test_out_of_range_time_is_accepted_with_null_timestamp(spark):
    raw_df = create_raw_trades_df(
        spark, [record(message(GOLDEN_TICKS[0], T=2**63 - 1))]
    )
    assert messages.get_rejected_payloads(raw_df).isEmpty()
    assert messages.trades(raw_df).first().trade_time is None


def test_leading_whitespace_does_not_affect_parsing(spark):
    valid_payload = record(message(GOLDEN_TICKS[0]))
    # Delete or replace each character of a synthetic record in turn.
    corrupted_payloads = [
        valid_payload[:index] + replacement + valid_payload[index + 1 :]
        for index in range(len(valid_payload))
        for replacement in ["", "0", ",", '"', ".", "e", "\\", "}", "\n"]
    ]
    unpadded_df, padded_df = (
        messages.parse_payloads(
            create_raw_trades_df(
                spark, [prefix + payload for payload in corrupted_payloads]
            )
        ).drop("payload")
        for prefix in ("", " ")
    )
    assert unpadded_df.collect() == padded_df.collect()


def test_golden_standard_and_legacy_candles(spark):
    ticks_df = create_input_df(spark, "trade_ticks", GOLDEN_TICKS)
    assert_same_rows(
        bars.candles(ticks_df, "minute"),
        [
            ("AAA", FIRST, 7400.0, 7410.0, 7390.0, 7404.0),
            ("AAA", SECOND, 7404.0, 7420.0, 7404.0, 7420.0),
            ("AAA", FOURTH, 7380.0, 7380.0, 7380.0, 7380.0),
        ],
    )
    assert_same_rows(
        bars.build_legacy_candles(ticks_df, "minute").select(
            "time", "open", "close", "differs"
        ),
        [
            (FIRST, 7405.0, 7401.0, True),
            (SECOND, 7420.0, 7404.0, True),
            (FOURTH, 7380.0, 7380.0, False),
        ],
    )


def test_golden_hour_rollup_from_minute_bars(spark):
    minute_bars_df = bars.build_bars(
        create_input_df(spark, "trade_ticks", GOLDEN_TICKS), "minute"
    )
    expected = (
        "hour",
        "AAA",
        FIRST,
        7400.0,
        7420.0,
        7380.0,
        7380.0,
        6.0,
        44395.35,
        66614 / 9,
        9,
    )
    assert_same_rows(roll_up_minute_bars(minute_bars_df, ("hour",)), [expected])


def test_golden_tick_directions(spark):
    directions_df = tape.compute_tick_directions(
        create_input_df(spark, "trade_ticks", GOLDEN_TICKS)
    ).orderBy("position")
    assert [
        row.direction for row in directions_df.collect()
    ] == "up up up down up down up up down".split()


def test_day_window_spans_one_more_minute_bucket_than_chart(spark):
    ticks_df = create_input_df(
        spark, "trade_ticks", make_sine_wave_ticks(1500, end_ms=NOW_MS + MINUTE_MS)
    )
    oldest_candle = (
        reports.get_recent_candles(ticks_df, "minute", AS_OF).orderBy("time").first()
    )
    assert (oldest_candle.position, oldest_candle.time) == (
        1440,
        AS_OF - timedelta(days=1, seconds=-30),
    )
    assert (
        reports.build_dashboard(ticks_df, AS_OF)
        .filter("report = 'volume_minute'")
        .count()
        == 1440
    )
    assert reports.compute_day_stats(ticks_df, AS_OF).first().trades == 1441


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(-9, 9), st.integers(1, 2 * DAY_MS), st.integers(0, 5).map(float)
        ),
        min_size=30,
    )
)
def test_rollup_of_partial_bars_matches_direct_aggregation(spark, trades):
    rows = [make_tick(*trade) for trade in trades]
    odd_df, even_df = (
        bars.build_bars(create_input_df(spark, "trade_ticks", rows[i::2]), "minute")
        for i in (0, 1)
    )
    expected = bars.build_bars(
        create_input_df(spark, "trade_ticks", rows), "day"
    ).collect()
    assert_same_rows(bars.roll_up(odd_df.union(even_df), "day"), expected)
    assert all(
        bar.low <= bar[field].price <= bar.high
        for bar in expected
        for field in ("first", "last")
    )


def test_open_and_close_are_exact_for_any_ids_and_prices(spark):
    ids = [-(2**63), -1, 0, 65_535, 65_536, 2**63 - 1]
    prices = [
        -1.0,
        0.0,
        1e-9,
        1e-8,
        0.3,
        0.1 + 0.2,
        1407374.88355327,
        1407374.88355328,
        1e300,
    ]
    pairs = list(combinations(product(ids, prices), 2))
    rows = [
        make_tick(trade_id, (minute + 1) * MINUTE_MS, price)
        for minute, pair in enumerate(pairs)
        for trade_id, price in pair
    ]
    bars_df = bars.build_bars(
        create_input_df(spark, "trade_ticks", rows), "minute", ["first", "last"]
    )
    assert bars_df.orderBy("start_ms").select("first", "last").collect() == pairs


def test_id_gaps_are_detected_at_any_bitmap_position(spark):
    ids = sorted(
        set(range(-130, 400)) - {-65, -1, 0, 63, 128, 130, *range(192, 320)}
    ) + [2**40]
    ticks_df = create_input_df(
        spark, "trade_ticks", [make_tick(i, 1000 + i, 1.0) for i in ids]
    )
    expected = [
        (
            "AAA",
            prev_id + 1,
            next_id - 1,
            next_id - prev_id - 1,
            1000 + prev_id,
            1000 + next_id,
        )
        for prev_id, next_id in zip(ids, ids[1:], strict=False)
        if next_id > prev_id + 1
    ]
    assert_same_rows(quality.find_id_gaps(ticks_df), expected)
