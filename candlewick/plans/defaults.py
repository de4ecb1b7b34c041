"""Defaults shared by the predefined queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from candlewick.jobs.registry import Registry
from candlewick.sources.scratch import new_scratch_path
from candlewick.sources.tables import read_table

# A fixed timestamp makes results reproducible. Pass ``as_of=utc_now()`` for live reports.
AS_OF = datetime(2024, 3, 11, 23, 50, 30)


def open_registry(
    spark: SparkSession, data_dir: str, output: str | None, *tables: str
) -> Registry:
    """Open the registry at ``output`` or a new scratch path, seeded from the named input tables."""
    registry = Registry(spark, output or new_scratch_path(spark, "registry"))
    registry.start_from(**{name: read_table(spark, data_dir, name) for name in tables})
    return registry
