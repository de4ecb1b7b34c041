"""Spark session setup with the library's recommended settings. Any other session also works."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint in every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs run the same plans repeatedly; cache their generated code,
    # and share it across the sessions that streaming queries clone.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTE_UNITS = "bkmgtp"


def get_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``cores`` local threads, or on the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("candlewick").config(map=SPARK_CONF)
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=settings or {}).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Cap Arrow batches sent to Python at about ``max_bytes``, unless a lower limit is already set.

    Spark reads the setting when a query runs, not when it is built, so it cannot be restored.
    """
    number, unit = re.match(
        r"\s*(-?\d+)([a-z]?)", spark.conf.get(_ARROW_BATCH_BYTES_KEY).lower()
    ).groups()
    if not 0 < int(number) * 1024 ** _BYTE_UNITS.index(unit or "b") <= max_bytes:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, max_bytes)
