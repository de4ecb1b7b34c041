"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from candlewick import cli
from candlewick.plans import training


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda cores: spark)


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_arguments_are_cast_to_parameter_types():
    raw_args = {"as_of": "2024-01-02 03:04", "horizon": "5", "output": "somewhere"}
    parsed_args = cli.parse_query_arguments(training.forecast_configs, raw_args)
    assert parsed_args == {
        "as_of": datetime(2024, 1, 2, 3, 4),
        "horizon": 5,
        "output": "somewhere",
    }
    with pytest.raises(SystemExit, match="takes: output, as_of, context, horizon"):
        cli.parse_query_arguments(training.forecast_configs, {"steps": "5"})


def test_run_saves_result_as_parquet(spark, odd_data, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "config_by_id",
            odd_data.path,
            "--set",
            "config_id=4",
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).first().identifier == "trendy__7"


def test_sql_can_query_market_views_and_registry(odd_data, tmp_path, capsys):
    cli.main(
        ["run", "mark_trained", odd_data.path, "--set", f"output={tmp_path}/registry"]
    )
    query = """
        SELECT DISTINCT upper(ops.identifier) AS name
        FROM train_ops JOIN trades USING (symbol) WHERE config_id = :id"""
    options = ["--set", "id=1", "--registry", f"{tmp_path}/registry"]
    cli.main(["sql", query, odd_data.path, f"{tmp_path}/export", *options])
    assert "TREND__1" in capsys.readouterr().out


def test_follow_once_writes_candles_and_prints_panel(odd_data, tmp_path, capsys):
    cli.main(
        ["follow", f"{odd_data.path}/feed_messages.parquet", str(tmp_path), "--once"]
    )
    assert "AAA" in capsys.readouterr().out
    assert list(tmp_path.glob("candles/**/*.parquet"))
