"""Union, join and repartition helpers for skewed keys and compute-heavy rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.ordering import with_global_row_number
from candlewick.sources.scratch import materialize

# Approximate number of rows per side that one task joins for a single key.
TILE_ROWS = 500
_MAX_BROADCAST_KEYS = 100_000
MAX_BROADCAST_ROWS = 1_000_000

# Maximum rows per salt group. Groups shrink if tasks would get too few of them to balance the load.
_SALT_GROUP_ROWS = 64
_SALT_GROUPS_PER_TASK = 16

_SALT_COL = "_lane"
_SALT_GROUP_COL = "_bundle"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def cache_join_side(df: DataFrame) -> DataFrame:
    """Materialize a narrow join input and broadcast it only if its row count is small enough."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition compute-heavy rows across all shuffle partitions, regardless of size in bytes."""
    return df.repartition(_get_shuffle_partitions(df), *keys)


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    salt: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Run an inner or left equi-join, salting ``skewed_df`` to distribute each key across all tasks.

    Each row of ``skewed_df`` gets a salt bucket from the hash of its ``salt`` columns. Rows of
    ``other_df`` are replicated only to the buckets their key uses, so a rare key costs one copy and
    neither side has to be small enough to broadcast. AQE skew handling does not cover these joins:
    it skips a join whose other side comes directly from an aggregation.

    ``skewed_df`` is read twice, so materialize it first if it is expensive to compute.

    Set ``costly`` when the join fans out or its output is compute-heavy. This prevents AQE from
    coalescing partitions that are small in bytes.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a spread join is inner or left, not {how!r}")
    join_keys = [*on, _SALT_COL]
    salted_df = skewed_df.withColumn(
        _SALT_COL, F.pmod(F.xxhash64(*salt), F.lit(_get_shuffle_partitions(skewed_df)))
    )
    replicated_df = salted_df.select(*join_keys).distinct().join(other_df, list(on))
    if costly:
        salted_df = spread(salted_df, *join_keys)
        replicated_df = spread(replicated_df, *join_keys).hint("merge")
    return salted_df.join(replicated_df, join_keys, how).drop(_SALT_COL)


def grouped_salted_join(
    skewed_df: DataFrame,
    wide_df: DataFrame,
    on: Sequence[str],
    order_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a ``salted_join`` with ``costly=True``, sending rows adjacent in ``order_by`` to the same task.

    A row of ``wide_df`` is replicated once per group of adjacent rows rather than once per task.
    ``order_by`` must have no ties within a key.
    """
    numbered_df = with_global_row_number(
        skewed_df, [*on, *order_by], _SALT_GROUP_COL, start=0
    )
    size = min(
        _SALT_GROUP_ROWS,
        numbered_df.count()
        // (_SALT_GROUPS_PER_TASK * _get_shuffle_partitions(skewed_df))
        + 1,
    )
    grouped_df = numbered_df.withColumn(
        _SALT_GROUP_COL, F.floor(F.col(_SALT_GROUP_COL) / size)
    )
    return salted_join(
        grouped_df, wide_df, on, [_SALT_GROUP_COL], how, costly=True
    ).drop(_SALT_GROUP_COL)


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    salts: tuple[Sequence[str], Sequence[str]],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run an inner equi-join on keys that may be skewed on either or both sides.

    The matches for a key form a grid of left rows by right rows. Large grids are split into tiles
    by the hash of each side's ``salts``, and the tiles go to different tasks. AQE detects skew from
    the size of the join input in bytes, so it misses a small group with a large fan-out.
    """
    axes = ("_down", "_across")
    sides = dict(zip(axes, (left_df, right_df), strict=True))
    tagged_df = union_by_name(
        df.select(*on, F.lit(True).alias(axis)) for axis, df in sides.items()
    )
    tile_counts = (
        (F.floor(F.count(axis) / tile_rows) + 1).alias(axis) for axis in axes
    )
    hot_keys_df = materialize(
        tagged_df.groupBy(*on).agg(*tile_counts).filter("_down * _across > 1")
    )
    num_hot_keys = hot_keys_df.count()
    if not num_hot_keys:
        return left_df.join(right_df, list(on))
    if num_hot_keys <= _MAX_BROADCAST_KEYS:
        hot_keys_df = F.broadcast(hot_keys_df)

    def assign_tiles(
        salt_axis: str, replica_axis: str, salt: Sequence[str]
    ) -> DataFrame:
        with_counts_df = (
            sides[salt_axis].join(hot_keys_df, list(on), "left").fillna(1, list(axes))
        )
        salted_df = with_counts_df.withColumn(
            salt_axis, F.pmod(F.xxhash64(*salt), F.col(salt_axis))
        )
        replicated_df = salted_df.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
        )
        return spread(replicated_df, *on, *axes)

    tiled_right_df = assign_tiles("_across", "_down", salts[1]).hint("merge")
    return (
        assign_tiles("_down", "_across", salts[0])
        .join(tiled_right_df, [*on, *axes])
        .drop(*axes)
    )
