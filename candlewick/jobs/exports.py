"""JSON exports of dashboard reports and ad hoc SQL results for a front end."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlewick.jobs.candle_tables import CANDLE_GRAINS
from candlewick.operators import bars, messages, reports
from candlewick.sources.store import Table


def refresh_dashboard(ticks: DataFrame, output_dir: str, as_of: datetime) -> Table:
    """Atomically overwrite the five dashboard reports, with one partition per report."""
    table = Table(
        ticks.sparkSession,
        output_dir,
        reports.DASHBOARD_SCHEMA,
        ["report"],
        file_format="json",
    )
    table.replace(reports.build_dashboard(ticks, as_of))
    return table


def register_market_views(raw_trades: DataFrame) -> None:
    """Register the ``trades`` and ``candles_<grain>`` temp views over the raw trades."""
    messages.trades(raw_trades).createOrReplaceTempView("trades")
    ticks = messages.parse_payloads(raw_trades, messages.PRICED_FIELDS)
    for grain in CANDLE_GRAINS:
        bars.candles(ticks, grain).createOrReplaceTempView(f"candles_{grain}")


def export_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, object],
    output_dir: str,
) -> Table:
    """Run a SQL statement against the session's views and write the result as JSON.

    Parameters are bound to ``:name`` markers after parsing, so they cannot inject SQL. The
    statement itself runs with the session's privileges and must come from a trusted caller.
    """
    result = spark.sql(statement, args=dict(parameters))
    table = Table(spark, output_dir, result.schema, file_format="json")
    table.replace(result)
    return table
