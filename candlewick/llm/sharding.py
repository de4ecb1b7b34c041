"""Uniform random shuffle into shards of exact sizes, without a global sort.

Follows Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003). A
communication matrix gives the number of rows each source partition sends to each shard, sampled
from the distribution a uniform permutation would produce. Each partition permutes its rows and
splits them according to its matrix row; after the exchange, each shard permutes what it received.

Rows are moved only by DataFrame operations. The driver holds only counts, at most
``MAX_MATRIX_CELLS`` of them.
"""

import math
import random
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.staging import broadcast_if_small, create_literal_df, materialize

MAX_MATRIX_CELLS = 500_000
# Target row count for source partitions and for the chunks in which a shard is permuted.
PARTITION_ROWS = 200_000
MIN_PARTITIONS = 512


def sample_hypergeometric(
    rng: random.Random, num_good: int, num_bad: int, num_draws: int
) -> int:
    """Sample the number of good items in ``num_draws`` draws without replacement.

    Supports any population size. Uses inverse transform sampling over the counts whose probability
    is distinguishable from zero in double precision.
    """
    mean = num_draws * num_good // max(num_good + num_bad, 1)
    margin = 40 + 12 * math.isqrt(mean)
    lower = max(0, num_draws - num_bad, mean - margin)
    upper = min(num_good, num_draws, mean + margin)
    k = np.arange(lower, upper, dtype=float)
    pmf_ratios = (
        (num_good - k) * (num_draws - k) / ((k + 1) * (num_bad - num_draws + k + 1))
    )
    log_weights = np.append(0, np.log(pmf_ratios).cumsum())
    cumulative = np.exp(log_weights - log_weights.max()).cumsum()
    return lower + int(cumulative.searchsorted(rng.random() * cumulative[-1]))


def sample_communication_matrix(
    source_sizes: Sequence[int], target_sizes: Sequence[int], rng: random.Random
) -> list[list[int]]:
    """Sample a count matrix with row sums ``source_sizes`` and column sums ``target_sizes``."""
    capacities, matrix = list(target_sizes), []
    for unassigned in source_sizes:
        row, remaining_capacity = [], sum(capacities)
        for target, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            assigned = sample_hypergeometric(
                rng, capacity, remaining_capacity, unassigned
            )
            row.append(assigned)
            capacities[target] -= assigned
            unassigned -= assigned
        matrix.append(row)
    return matrix


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: Sequence[str] | None = None
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's gapless zero-based position in its shard.

    Shard sizes differ by at most one row, with the larger shards first. The result depends only on
    the seed and the rows, not on their order or partitioning, so task retries are deterministic.
    ``key`` lists columns that uniquely identify a row, which avoids hashing all the others.

    Every row gets its own slot, even with nulls or duplicates. Existing ``shard`` and ``slot``
    columns are replaced, and all others pass through. Empty input produces empty output.
    """
    if not 1 <= num_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_MATRIX_CELLS}")
    df = df.drop("shard", "slot")
    num_rows = df.count()
    target_partitions = max(MIN_PARTITIONS, math.ceil(num_rows / PARTITION_ROWS))
    num_partitions = min(target_partitions, MAX_MATRIX_CELLS // num_shards)
    num_chunks = math.ceil(target_partitions / num_shards)

    row_key = F.to_json(F.struct(*(key or ["*"])))
    # Use 128 bits: 64-bit hashes collide across billions of rows, and a task retry could swap ties.
    sort_key = F.unhex(F.md5(F.concat(F.lit(str(seed)), row_key)))
    hashed = df.select(F.struct("*").alias("row"), sort_key.alias("draw"))
    partitioned = hashed.withColumn(
        "source", F.pmod(F.xxhash64("draw"), F.lit(num_partitions))
    )
    shard_sizes = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    sharded = _assign_shards(partitioned, shard_sizes, random.Random(seed))

    rehashed = sharded.select(
        "row", "shard", F.xxhash64(F.lit(seed), "source", "place").alias("draw")
    )
    return _assign_slots(rehashed, num_chunks).select("row.*", "shard", "slot")


def _assign_shards(
    partitioned: DataFrame, shard_sizes: list[int], rng: random.Random
) -> DataFrame:
    """Permute each source partition and split it across shards per the communication matrix."""
    source_counts = dict(sorted(partitioned.groupBy("source").count().collect()))
    matrix = sample_communication_matrix(list(source_counts.values()), shard_sizes, rng)
    boundary_rows = zip(
        source_counts, (list(accumulate(row)) for row in matrix), strict=True
    )
    boundaries = create_literal_df(
        partitioned.sparkSession, boundary_rows, "source bigint, cuts array<bigint>"
    )
    rank = F.row_number().over(Window.partitionBy("source").orderBy("draw"))
    ranked = partitioned.withColumn("place", rank).join(
        F.broadcast(boundaries), "source"
    )
    return ranked.withColumn(
        "shard", F.size(F.filter("cuts", lambda boundary: boundary < F.col("place")))
    )


def _assign_slots(sharded: DataFrame, num_chunks: int) -> DataFrame:
    """Permute each shard as a concatenation of random chunks, so that no task sorts a whole shard."""
    chunked = sharded.withColumn("piece", F.pmod(F.xxhash64("draw"), F.lit(num_chunks)))
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("piece"))
    chunk_sizes = chunked.groupBy("shard", "piece").count()
    offsets = chunk_sizes.select(
        "shard", "piece", (running_total - F.col("count")).alias("start")
    )
    rank = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("draw"))
    return (
        chunked.withColumn("place", rank)
        .join(
            broadcast_if_small(materialize(offsets, "shard-starts")), ["shard", "piece"]
        )
        .withColumn("slot", F.col("start") + F.col("place") - 1)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
