"""Row numbers, running sums and lagged values over groups of any size.

A window partitioned by symbol sorts all trades of a high-volume pair in one task. To avoid this
skew, each group is split into consecutive blocks of bounded size. Window functions run within each
block, and the carry-over from preceding blocks comes from a summary with one row per block.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.sources.scratch import materialize

# Maximum number of rows, or of block summaries for one group, that a single task should sort.
MAX_BLOCK_ROWS = 2_000_000

_BLOCK_COL = "_block"
_ROW_COUNT_COL = "_rows"


def with_running_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    position: str = "position",
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    block: Column | None = None,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Add a 1-based row number, running sums and lagged values per group, ordered by ``order_by``.

    The ``group_by`` columns must not be null. ``sums`` adds running sums of non-null values up to
    and including the current row. ``previous`` adds values from the preceding row, and requires
    ``order_by`` to be plain columns in ascending order.

    ``block`` is a cheap hint for assigning blocks: any integer that is non-decreasing along
    ``order_by``, such as an ID bucket. The resulting block sizes are checked. If they are too
    skewed, or no hint is given, the rows are range-partitioned instead, at the cost of a shuffle
    and a checkpoint.
    """
    sums, previous = sums or {}, previous or {}

    def summarize_blocks(blocked_df: DataFrame) -> DataFrame:
        return blocked_df.groupBy(_BLOCK_COL, *group_by).agg(
            F.count("*").alias(_ROW_COUNT_COL),
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(
                F.max_by(value, F.struct(*order_by)).alias(name)
                for name, value in previous.items()
            ),
        )

    def merge_adjacent_blocks(summary_df: DataFrame) -> DataFrame:
        return summary_df.groupBy(
            F.shiftright(_BLOCK_COL, 1).alias(_BLOCK_COL), *group_by
        ).agg(
            *(F.sum(name).alias(name) for name in (_ROW_COUNT_COL, *sums)),
            *(F.max_by(name, summary_df[_BLOCK_COL]).alias(name) for name in previous),
        )

    if block is not None:
        summary_df = materialize(summarize_blocks(df.withColumn(_BLOCK_COL, block)))
        max_rows, max_blocks = _get_block_stats(summary_df, group_by)
        while max_rows <= max_block_rows < max_blocks:
            block, summary_df = F.shiftright(block, 1), materialize(
                merge_adjacent_blocks(summary_df)
            )
            max_rows, max_blocks = _get_block_stats(summary_df, group_by)
        blocked_df = df.withColumn(_BLOCK_COL, block)
    if block is None or max_rows > max_block_rows:
        blocked_df = with_range_blocks(df, [*group_by, *order_by])
        summary_df = summarize_blocks(blocked_df)

    summary_window = Window.partitionBy(*group_by).orderBy(_BLOCK_COL)
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_struct = F.struct(
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in (_ROW_COUNT_COL, *sums)
        ),
        *(F.lag(name).over(summary_window).alias(name) for name in previous),
    )
    carry_df = summary_df.select(_BLOCK_COL, *group_by, carry_struct.alias("_carry"))

    block_window = Window.partitionBy(_BLOCK_COL, *group_by).orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed_df = blocked_df.withColumns(
        {position: F.row_number().over(block_window)}
        | {name: F.sum(value).over(running_window) for name, value in sums.items()}
        | {name: F.lag(value).over(block_window) for name, value in previous.items()}
    )

    carry = F.col("_carry")
    is_block_start = F.col(position) == 1
    return windowed_df.join(carry_df, [_BLOCK_COL, *group_by]).select(
        *df.columns,
        (carry[_ROW_COUNT_COL] + F.col(position)).alias(position),
        *((carry[name] + F.col(name)).alias(name) for name in sums),
        *(
            F.when(is_block_start, carry[name]).otherwise(F.col(name)).alias(name)
            for name in previous
        ),
    )


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized blocks and add the ascending ID as ``_block``."""
    # The source partition ID breaks ties among many equal rows and is stable across task retries.
    tagged_df = df.withColumn(_BLOCK_COL, F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(*order_by, _BLOCK_COL)
    # Range bounds are resampled on every evaluation, so the blocks must be materialized before use.
    return materialize(partitioned_df.withColumn(_BLOCK_COL, F.spark_partition_id()))


def _get_block_stats(summary_df: DataFrame, group_by: Sequence[str]) -> tuple[int, int]:
    """Return the maximum rows per block and the maximum blocks per group."""
    stats_df = summary_df.groupBy(*group_by).agg(
        F.max(_ROW_COUNT_COL).alias(_ROW_COUNT_COL), F.count("*").alias("blocks")
    )
    max_rows, max_blocks = stats_df.agg(F.max(_ROW_COUNT_COL), F.max("blocks")).first()
    return max_rows or 0, max_blocks or 0


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    start: int = 1,
) -> DataFrame:
    """Add a global row number using a distributed sort. ``order_by`` must have no ties.

    Only the row count of each partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The ID holds the partition ID in its upper bits and the row index in its lower 33 bits.
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, 33).cast("int")
    row_index = F.col(output_col).bitwiseAND(2**33 - 1)
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    preceding_sizes = [
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    ]
    offsets_json = json.dumps(list(accumulate(preceding_sizes, initial=start)))
    offset = F.from_json(F.lit(offsets_json), "array<bigint>")[partition_id]
    return indexed_df.withColumn(output_col, offset + row_index)


def with_sequential_ids(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str],
    existing_df: DataFrame,
) -> DataFrame:
    """Assign consecutive IDs ordered by ``order_by``, starting after the maximum ID in ``existing_df``."""
    max_id = existing_df.agg(F.max(id_column)).first()[0] or 0
    return with_global_row_number(df, order_by, id_column, start=max_id + 1)
