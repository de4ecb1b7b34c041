"""Tests for column expressions: time, numbers, strict JSON, options and serialized networks."""

import json
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.functions import clock, networks, numbers, options
from candlewick.functions.json_text import is_one_value
from tests.samples import make_network, make_serialized_network

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_last_half_second_rounds_into_next_bucket(spark):
    def bucket_by_minute(ms):
        return clock.bucket_ms(ms, "minute")

    assert apply(spark, bucket_by_minute, [59_499, 59_500, -500, -501], "long") == [
        0,
        60_000,
        0,
        -60_000,
    ]


def test_timestamp_in_session_timezone_dst_gap_is_unchanged(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 5, 999_000)
    time_col = clock.timestamp_literal(dst_gap_time)
    columns = (
        time_col,
        clock.timestamp_to_ms(time_col),
        clock.format_timestamp(time_col),
        clock.time_of_day(clock.timestamp_to_ms(time_col)),
    )
    row = spark.range(1).select(*columns).first()
    assert row == (dst_gap_time, 1710037805999, "2024-03-10 02:30:05", "02:30:05")


def test_timezone_aware_datetime_is_converted_to_utc():
    assert (
        clock.epoch_ms(datetime(1970, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == 0
    )


def test_named_timezones_follow_daylight_saving(spark):
    utc_times = [datetime(2024, 3, 10, 6, 59), datetime(2024, 3, 10, 7)]
    local_times = apply(
        spark,
        lambda t: clock.to_timezone(t, "America/New_York"),
        utc_times,
        "timestamp_ntz",
    )
    assert local_times == [datetime(2024, 3, 10, 1, 59), datetime(2024, 3, 10, 3)]


def test_unknown_grain_raises_value_error(spark):
    with pytest.raises(ValueError, match="minutes"):
        clock.bucket_ms(F.lit(0), "minutes")


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    valid = {"1": 1.0, " -2.5 ": -2.5, ".5": 0.5, "1e-3": 0.001}
    invalid = [None, "", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", "１", "1\n"]
    assert (
        apply(spark, numbers.parse_number, [*valid, *invalid])
        == [*valid.values()] + [None] * 10
    )


@few_examples
@given(st.lists(st.integers(0, 10**15 - 1), min_size=200, max_size=200))
def test_quote_round_trips_through_double(spark, unscaled_values):
    quotes = [
        Decimal(value).scaleb(-8)
        for value in [*unscaled_values, 10**15, 987654321012_000000]
    ]
    assert apply(spark, numbers.to_quote, map(float, quotes), "double") == quotes


def test_notional_is_exact_for_extreme_values_and_rounded_once(spark):
    max_quote = Decimal("9999999999.99999999")
    groups = {
        "largest": [(max_quote, max_quote)] * 500,
        "half": [(Decimal("1.005"), Decimal(1))],
        "carry": [(Decimal("0.0005"), Decimal(1))] * 10,
        "mean just short of half": [(Decimal("0.005"), Decimal(1))] * 3
        + [(Decimal("0.09999999"), Decimal("0.10000001")), (Decimal(0), Decimal(0))],
    }
    df = spark.createDataFrame(
        [(name, *trade) for name, trades in groups.items() for trade in trades],
        f"name string, price {numbers.QUOTE_TYPE}, quantity {numbers.QUOTE_TYPE}",
    )
    parts = numbers.split_notional(numbers.exact_notional(df.price, df.quantity))
    total = numbers.combine_notional(*map(F.sum, parts))
    result_df = df.groupBy("name").agg(
        numbers.round_to_cents(total),
        numbers.mean_cents(total, F.count("*")),
        numbers.format_money(total),
    )
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        for name, *actual in result_df.collect():
            exact_total = sum(price * quantity for price, quantity in groups[name])
            rounded_total, mean = (
                x.quantize(Decimal("0.01"))
                for x in (exact_total, exact_total / len(groups[name]))
            )
            assert actual == [rounded_total, mean, f"{rounded_total:,}"]


def test_json_must_be_exactly_one_value(spark):
    valid = ['{"a":1}', " [1, 2]\n", "null", "7", '"text"']
    # Intentionally malformed JSON.
    malformed = [None, "", " ", '{"a":1} x', '{"a":1}{"a":2}', '{"a":1}}', "1,2", "1]"]
    malformed += ["[1", "{'a':1}", "NaN", '{"a":1,}', '{"a":01}']
    assert apply(spark, is_one_value, valid + malformed) == [True] * 5 + [False] * len(
        malformed
    )


def test_valid_model_requires_numeric_layers_with_matching_shapes(spark):
    first_layer, second_layer = make_network([3, 2])["layers"]
    invalid = [
        None,
        "",
        "[]",
        "{}",
        make_serialized_network()[:-5],
        make_serialized_network() + "x",
    ]
    invalid += [
        make_serialized_network(out_b=bias)
        for bias in ([1] * 3, [1, 1, 1, None], [1, 1, 1, "1"])
    ]
    invalid += [
        make_serialized_network(out_b=[1, 1, 1, float("nan")]),
        make_serialized_network(out_w=[[1, 2]] * 4),
    ]
    invalid += [
        make_serialized_network([3, 2], layers=layers)
        for layers in (
            [],
            [None, second_layer],
            [second_layer],
            [first_layer | {"u": []}, second_layer],
            [first_layer | {"b": first_layer["b"][1:]}, second_layer],
            [first_layer, second_layer | {"w": [*second_layer["w"][1:], [1]]}],
        )
    ]
    models = [
        make_serialized_network(),
        make_serialized_network([3, 2]),
        json.dumps(make_network([1])),
        *invalid,
    ]
    results = apply(
        spark, lambda model: networks.is_valid_model(model, F.lit(1.0)), models
    )
    assert results == [True] * 3 + [False] * len(invalid)
    invalid_norm_results = apply(
        spark,
        lambda n: networks.is_valid_model(F.lit(models[0]), n),
        [0.0, None],
        "double",
    )
    assert invalid_norm_results == [False, False]


def test_error_rates_skips_first_nine_entries_of_long_logs(spark):
    logs = [None] + [[(str(i), f" {i}") for i in range(length)] for length in (10, 11)]
    rates = apply(
        spark, networks.error_rates, logs, "array<struct<iter string, err string>>"
    )
    assert rates == [[], list(range(10)), [9, 10]]


def test_identifier_suffix_is_below_one_billion(spark):
    identifier = options.make_identifier(F.lit("a__b"), F.lit(3_000_000_007))
    row = spark.range(1).select(identifier, options.display_name(identifier)).first()
    assert row == ("a__b__7", "a")


def test_unknown_option_raises_value_error(spark):
    with pytest.raises(ValueError, match="hiden_layers"):
        options.default_options(hiden_layers=[3])
