"""Readers and writers for the landing folder, where raw files are stored before loading.

There are two file formats. Files from a delivery service hold concatenated records with no
delimiter. Files from the library's collector end each record with a terminator that JSON cannot
contain, so records round-trip exactly regardless of message content.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from candlewick.functions.clock import SECOND_MS, timestamp_to_ms, ms_to_timestamp
from candlewick.sources.folders import Folder
from candlewick.sources.store import format_batch_name
from candlewick.sources.tables import file_stream_reader

# Records are flushed every 300 seconds or 5 MB, whichever comes first.
FLUSH_SECONDS = 300
FLUSH_BYTES = 5 * 1024 * 1024

# The ASCII record separator, followed by a newline for readability.
_TERMINATOR = "\x1e\n"

# Rejects path traversal and names that Spark treats as hidden.
_SAFE_FILE_NAME_PATTERN = r"\A(?![._])[\p{L}\p{N}_.-]+\z"

_MAX_BROADCAST_WINDOWS = 1_000_000


def land_records(
    records: DataFrame, landing_dir: str, batch_id: int, target_file_bytes: int
) -> None:
    """Idempotently write a batch of ``record`` values, partitioned by ``received_at`` flush window.

    A window larger than ``target_file_bytes`` is hash-partitioned by ``message_id`` into as many
    files as needed, which also spreads a skewed window across tasks.
    """
    folder = Folder(records.sparkSession, landing_dir)
    if folder.has(format_batch_name(batch_id)):
        return
    received_ms = timestamp_to_ms(F.col("received_at"))
    windowed = records.withColumn(
        "window_ms", received_ms - F.pmod(received_ms, F.lit(FLUSH_SECONDS * SECOND_MS))
    )
    window_bytes = F.sum(F.octet_length("record") + len(_TERMINATOR))
    file_counts = windowed.groupBy("window_ms").agg(
        F.ceil(window_bytes / target_file_bytes).alias("files")
    )
    large_windows = file_counts.filter("files > 1")
    if large_windows.count() <= _MAX_BROADCAST_WINDOWS:
        large_windows = F.broadcast(large_windows)
    bucket = F.pmod(F.xxhash64("message_id"), F.coalesce("files", F.lit(1))).alias(
        "part"
    )
    bucketed = windowed.join(large_windows, "window_ms", "left").select(
        "window_ms", bucket, "record"
    )
    with folder.publishing(format_batch_name(batch_id)) as staging_name:
        writer = bucketed.repartition("window_ms", "part").write.partitionBy(
            "window_ms", "part"
        )
        writer.text(folder.child(staging_name), lineSep=_TERMINATOR)


def read_collected(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the collector's files as rows of ``window_start`` and ``record``."""
    Folder(spark, landing_dir).create()
    lines = spark.read.schema("value string").text(landing_dir, lineSep=_TERMINATOR)
    window_ms = F.col("window_ms") if "window_ms" in lines.columns else F.lit(None)
    window_start = ms_to_timestamp(window_ms.cast("bigint")).alias("window_start")
    return lines.select(window_start, F.col("value").alias("record"))


def _landing_stream_reader(spark: SparkSession, landing_dir: str) -> DataStreamReader:
    Folder(spark, landing_dir).create()
    return file_stream_reader(spark)


def stream_collected(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the collector's files as rows of ``file_name`` and ``payload``."""
    lines = _landing_stream_reader(spark, landing_dir).text(
        landing_dir, lineSep=_TERMINATOR
    )
    return lines.select("_metadata.file_name", F.col("value").alias("payload"))


def _delivered_file_name() -> Column:
    """Return a delivered file's ``file_name=`` partition value, falling back to its own name."""
    partition_value = F.regexp_extract(
        "_metadata.file_path", "/file_name=([^/]+)/[^/]+$", 1
    )
    return F.coalesce(
        F.nullif(partition_value, F.lit("")), "_metadata.file_name"
    ).alias("file_name")


def stream_delivered(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream undelimited files whole, as ``file_name`` and a ``body`` bounded by the flush size."""
    files = _landing_stream_reader(spark, landing_dir).text(landing_dir, wholetext=True)
    return files.select(_delivered_file_name(), F.col("value").alias("body"))


def deliver_files(notifications: DataFrame, landing_dir: str) -> None:
    """Idempotently write each notification's ``body`` to the landing folder by ``file_name``.

    Files become visible only when complete, and existing files are skipped. Spark's writer cannot
    name output files, so each body is the only file in its ``file_name=`` partition folder, and
    ends with a newline.
    """
    folder = Folder(notifications.sparkSession, landing_dir)
    folder.create()
    name = F.col("file_name")
    name_error = F.raise_error(F.concat(F.lit("not a plain file name: "), name))
    validated_name = (
        F.when(name.rlike(_SAFE_FILE_NAME_PATTERN), name)
        .otherwise(name_error)
        .alias("file_name")
    )
    files = notifications.select(validated_name, "body")
    existing_files = files.sparkSession.read.load(
        folder.uri, "binaryFile", recursiveFileLookup=True
    )
    new_files = files.join(
        existing_files.select(_delivered_file_name()), "file_name", "left_anti"
    )
    with folder.publishing(f"delivery-{uuid.uuid4().hex}") as staging_name:
        new_files.dropDuplicates(["file_name"]).write.partitionBy("file_name").text(
            folder.child(staging_name)
        )
