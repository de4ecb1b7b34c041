"""Schemas and readers for the input tables. Timestamps are UTC, stored as ``timestamp_ntz``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from candlewick.functions.options import OPTIONS_SCHEMA

ERROR_LOG_TYPE = "array<struct<iter: string, err: string>>"
STEPS_TYPE = (
    "array<struct<open: double, high: double, low: double, close: double, t: bigint>>"
)

SCHEMAS = {
    "feed_messages": "message_id bigint, received_at timestamp_ntz, message string",
    "landed_files": "file_name string, landed_at timestamp_ntz, body string",
    "raw_trades": "payload string, loaded_at timestamp_ntz",
    "trade_ticks": (
        "trade_id bigint, symbol string, event_type string, price double, quantity double,"
        " buyer_order_id bigint, seller_order_id bigint, market_maker boolean,"
        " trade_ms bigint, event_ms bigint, loaded_at timestamp_ntz"
    ),
    "config_requests": (
        "request_id bigint, submitted_at timestamp_ntz, symbol string, model_name string,"
        " email string, learn_rate string, error_thresh string, iterations string,"
        " hidden_layers string"
    ),
    "option_texts": "text_id bigint, submitted_at timestamp_ntz, symbol string, ops_text string",
    "train_ops": (
        f"config_id bigint, created_at timestamp_ntz, symbol string, ops {OPTIONS_SCHEMA}, train boolean"
    ),
    "train_runs": (
        "run_id bigint, config_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz,"
        " log_lines array<string>"
    ),
    "models": (
        "model_id bigint, created_at timestamp_ntz, symbol string, model string, svg string,"
        f" error_log {ERROR_LOG_TYPE}, ops {OPTIONS_SCHEMA}"
    ),
    "guesses": (
        f"guess_id bigint, created_at timestamp_ntz, symbol string, steps {STEPS_TYPE}, model string"
    ),
}

# Approximate input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
# By default, the file source skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = f"{2**62}ms"


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or a directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader with no file age limit and bounded micro-batches."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=UNLIMITED_FILE_AGE,
        maxBytesPerTrigger=BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory as a stream, picking up new files as they are added."""
    parent, name = posixpath.split(path.rstrip("/"))
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    glob_pattern = posixpath.join(parent, f"{{{name}}}")
    return file_stream_reader(spark).schema(schema).parquet(glob_pattern)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream, in file order."""
    return stream_parquet(spark, get_table_path(data_dir, name), SCHEMAS[name])
