"""Arrow-based helpers for applying Python generators to DataFrame partitions or groups."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import candlewick.llm

# Target size of input and output Arrow batches, regardless of text length.
BATCH_BYTES = 2 * 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Serialize this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(candlewick.llm)


def _estimate_row_bytes(row: tuple) -> int:
    size = 0
    for value in row:
        if isinstance(value, np.ndarray):
            size += value.nbytes
        elif isinstance(value, (bytes, str, list)):
            size += len(value)
    return size + 32 * len(row)


def _fast_to_pylist(column: pa.Array) -> list:
    """Convert like ``to_pylist``, with a much faster path for integers and integer lists."""
    if pa.types.is_integer(column.type) and not column.null_count:
        return column.to_numpy().tolist()
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return [
            _fast_to_pylist(items.values) if items.is_valid else None
            for items in column
        ]
    return column.to_pylist()


def _gc_freeze_imports() -> None:
    """Exclude already loaded objects from garbage collection, once per worker process.

    Spark runs the GC after every task, and traversing all imported modules takes longer than a
    short task does.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def iter_batches(
    rows: Iterable[tuple], batch_bytes: int = BATCH_BYTES
) -> Iterator[list[tuple]]:
    """Yield consecutive rows in batches of approximately ``batch_bytes``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += _estimate_row_bytes(row)
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row tuples. It must yield tuples matching ``schema``."""
    df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_columns = (map(_fast_to_pylist, batch.columns) for batch in batches)
        input_rows = (
            row for columns in batch_columns for row in zip(*columns, strict=True)
        )
        for output_rows in iter_batches(func(input_rows)):
            arrays = map(pa.array, zip(*output_rows, strict=True), arrow_schema.types)
            yield pa.record_batch(list(arrays), schema=arrow_schema)
        _gc_freeze_imports()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    func: Callable[[object, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group by the first column and call ``func`` with each key and its rows, minus the key."""

    def process_groups(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(sorted_rows, itemgetter(0)):
            yield from func(key, (row[1:] for row in group))

    key_col = df.columns[0]
    return map_rows(
        df.repartition(key_col).sortWithinPartitions(key_col), process_groups, schema
    )


def with_mapped_column(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], pa.Array],
    output_ddl: str,
    costly: bool = False,
) -> DataFrame:
    """Add or replace a column by applying ``func`` to Arrow batches of ``input_col``.

    ``output_ddl`` declares the column as "name type". Set ``costly`` to mark the UDF as
    nondeterministic, which stops Catalyst from re-evaluating it for each reference to the column.
    """
    df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    (field,) = StructType.fromDDL(output_ddl)
    udf = F.arrow_udf(func, field.dataType)
    return df.withColumn(
        field.name, (udf.asNondeterministic() if costly else udf)(input_col)
    )
