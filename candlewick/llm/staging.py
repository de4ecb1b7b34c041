"""Staging tables in the cluster's shared scratch directory, and broadcast join helpers."""

import json
import posixpath
import uuid
from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from candlewick.operators.joins import salted_join
from candlewick.session import changed_settings
from candlewick.sources.scratch import new_scratch_path

MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows can be several megabytes, so keep row groups small and check their size often.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def _write_and_read(dfs: Sequence[DataFrame], path: str) -> DataFrame:
    spark = dfs[0].sparkSession
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        for df in dfs:
            df.write.options(**_PARQUET_OPTIONS).parquet(path, mode="append")
    # Disable vectored reads: many threads would each retain a row-group-sized off-heap buffer.
    reader = spark.read.option("parquet.hadoop.vectored.io.enabled", "false")
    return reader.schema(dfs[0].schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table that survives executor loss and is not cleaned up."""
    return _write_and_read([rows], new_scratch_path(rows.sparkSession, purpose))


class Workspace:
    """A temporary directory for the staging tables of one operator call, deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._root = new_scratch_path(spark, purpose)
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._root)

    def new_path(self) -> str:
        """Return a unique path inside the workspace."""
        return posixpath.join(self._root, uuid.uuid4().hex)

    def store(self, *dfs: DataFrame) -> DataFrame:
        """Write the DataFrames sequentially to one staging table that survives executor loss."""
        path = self.new_path()
        staged_df = _write_and_read(dfs, path)
        self._paths[staged_df] = path
        return staged_df

    def release(self, staged_df: DataFrame) -> None:
        """Delete a table returned by ``store``. Call this as soon as it is no longer needed."""
        self._remove(self._paths.pop(staged_df))

    def _remove(self, path: str) -> None:
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` fits the broadcast limit. Runs a Spark job."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``is_broadcastable``; otherwise joins on ``rows`` will shuffle."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def skew_safe_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, salt: str, how: str = "inner"
) -> DataFrame:
    """Join on a possibly skewed key: broadcast ``lookup_df`` if it fits, else use a salted join."""
    if is_broadcastable(lookup_df):
        return skewed_df.join(F.broadcast(lookup_df), key, how)
    return salted_join(skewed_df, lookup_df, [key], [salt], how)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from a few local rows, avoiding ``createDataFrame``'s Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )
