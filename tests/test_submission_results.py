"""Tests for queueing and reporting queries against plain Python reference implementations."""

import re
from decimal import Decimal

from candlewick.functions.clock import epoch_ms
from candlewick.plans import registry
from tests.brute_force import parse_option_text
from tests.support import assert_same_rows, collect_rows_by_key


def read_form(row: dict) -> list | None:
    def validate_number(text, pattern, min_value, max_value):
        if text is None or not re.fullmatch(f" *{pattern} *", text):
            raise ValueError(text)
        if not min_value <= Decimal(text) <= max_value:
            raise ValueError(text)
        return text

    try:
        rate, threshold = (
            float(validate_number(row[name], r"[0-9]+(\.[0-9]+)?", 0, 100)) / 100
            for name in ("learn_rate", "error_thresh")
        )
        iterations = int(validate_number(row["iterations"], "[0-9]+", 0, 1000))
        sizes = (row["hidden_layers"] or "").split(",")
        layers = [int(validate_number(size, "[0-9]+", 1, 2**31 - 1)) for size in sizes]
    except ValueError:
        return None
    identifier = f"{row['model_name'] or ''}__{row['request_id']}"
    options = [
        rate,
        threshold,
        iterations,
        10,
        row["email"] or "",
        layers,
        7800.0,
        identifier,
    ]
    return None if row["symbol"] is None else options


def build_expected_queue(
    data, table: str, id_column: str, parse_options
) -> list[tuple]:
    config_id = data.rows("SELECT coalesce(max(config_id), 0) AS id FROM train_ops")[0][
        "id"
    ]
    expected = []
    for row in data.rows(f"FROM {table} ORDER BY submitted_at, {id_column}"):
        if options := parse_options(row):
            config_id += 1
            expected.append(
                (row[id_column], "queued", config_id, row["symbol"], *options)
            )
        else:
            expected.append((row[id_column], "rejected", *[None] * 10))
    return expected


def test_enqueue_configs(spark, data):
    expected = build_expected_queue(data, "config_requests", "request_id", read_form)
    assert_same_rows(registry.enqueue_configs(spark, data.path), expected)


def test_enqueue_option_texts(spark, data):
    expected = build_expected_queue(
        data, "option_texts", "text_id", lambda row: parse_option_text(row["ops_text"])
    )
    assert_same_rows(registry.enqueue_option_texts(spark, data.path), expected)


def test_option_fingerprints(spark, data):
    results = collect_rows_by_key(
        registry.option_fingerprints(spark, data.path), "text_id"
    )
    texts = data.rows("FROM option_texts")
    options = {
        row["text_id"]: ops
        for row in texts
        if (ops := parse_option_text(row["ops_text"]))
    }
    assert results.keys() == options.keys()
    for text_id, row in results.items():
        same_options_ids = {
            other_id for other_id in options if options[other_id] == options[text_id]
        }
        same_fingerprint_ids = {
            other_id
            for other_id in results
            if results[other_id]["fingerprint"] == row["fingerprint"]
        }
        assert (row["first_text_id"], row["copies"], same_fingerprint_ids) == (
            min(same_options_ids),
            len(same_options_ids),
            same_options_ids,
        )
        assert len(row["fingerprint"]) == 64


def test_run_report(spark, data):
    results = collect_rows_by_key(registry.run_report(spark, data.path), "run_id")
    finished_runs = data.rows(
        "FROM train_runs JOIN train_ops USING (config_id) WHERE finished_at IS NOT NULL"
    )
    assert len(results) == len(finished_runs)
    for run in finished_runs:
        row, ops = results[run["run_id"]], run["ops"] or {}
        times = run["started_at"], run["finished_at"]
        runtime_ms = epoch_ms(times[1]) - epoch_ms(times[0])
        expected = [
            run["config_id"],
            *times,
            runtime_ms,
            ops.get("identifier"),
            ops.get("email"),
        ]
        assert list(row.values())[1:-1] == expected
        for value in (run["config_id"], runtime_ms, ops.get("identifier") or ""):
            assert str(value) in row["notice"]
        assert all(f"{time:%Y-%m-%d %H:%M:%S}" in row["notice"] for time in times)
