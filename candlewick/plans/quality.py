"""Data quality checks for the market data pipeline: malformed, duplicate, missing or late data."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import messages, quality
from candlewick.sources.tables import read_table


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the loader would recover and reject from each landed file."""
    return quality.audit_files(read_table(spark, data_dir, "landed_files"))


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw payloads that are not valid priced trades, with the rejection reason."""
    return messages.get_rejected_payloads(read_table(spark, data_dir, "raw_trades"))


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, keeping each trade's first delivery and its delivery count."""
    return quality.deduplicate_stored_ticks(read_table(spark, data_dir, "trade_ticks"))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trades as gaps in each symbol's trade id sequence."""
    return quality.find_id_gaps(read_table(spark, data_dir, "trade_ticks"))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag (the time until a trade is queryable) per load hour."""
    return quality.compute_ingest_lag(read_table(spark, data_dir, "trade_ticks"))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail ingestion lag per load date."""
    return quality.compute_ingest_lag_quantiles(
        read_table(spark, data_dir, "trade_ticks")
    )


def trade_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's typical and peak trades per second, for sizing the collector."""
    return quality.compute_trade_rate_quantiles(
        read_table(spark, data_dir, "trade_ticks")
    )


def approx_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade and order counts and the median price per symbol and day."""
    return quality.compute_approx_daily_stats(
        read_table(spark, data_dir, "trade_ticks")
    )
