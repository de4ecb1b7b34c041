"""Duplicate substring detection by comparing adjacent entries of a distributed suffix array.

Symbols can be bytes or wider integers, so the same search handles raw text and phrase sequences.
"""

from bisect import bisect_left
from collections.abc import Iterator
from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
    RecordCodec,
    change_mask,
    compute_fingerprints,
    mask_to_ranges,
)
from candlewick.llm.suffix_array import BLOCK_SCHEMA, PADDING, Shape, SuffixSorter
from candlewick.llm.tasks import map_groups
from candlewick.operators.joins import union_by_name
from candlewick.operators.ordering import with_running_columns

_RUNS_SCHEMA = "doc_id bigint, start bigint, low bigint, high bigint"


def later_runs(
    passages: DataFrame, bound: int, length: int, block_size: int, sorter: SuffixSorter
) -> DataFrame:
    """Find runs of positions whose next ``length`` symbols also occur at an earlier position.

    ``passages`` is read twice. Its ``doc_id`` and ``start`` columns define the order, and
    ``symbols`` holds packed 1, 2, 4 or 8-byte integers in ``[1, bound)``, where ``bound - 1``
    terminates a passage. Returns ``doc_id``, ``start`` and a run of positions ``[low, high)``
    within that passage.
    """
    symbol_bytes = RecordCodec(bound).size
    sizes = passages.select(
        "doc_id", "start", _div(F.length("symbols"), symbol_bytes).alias("size")
    )
    cumulative_sizes = with_running_columns(
        sizes, [], ["doc_id", "start"], sums={"high": F.col("size")}
    )
    passage_ranges = sorter.work.store(
        cumulative_sizes.select("doc_id", "start", F.expr("high - size AS low"), "high")
    )
    n_symbols = passage_ranges.agg(F.max("high")).first()[0]
    if not n_symbols:
        return passage_ranges
    # Each block is sorted with one splitter per other block, so the number of blocks must not
    # exceed the block size.
    block_size = max(block_size, isqrt(n_symbols) // 3 * 3)
    shape = Shape.of(n_symbols, bound, block_size)

    # Each block extends past its end far enough to hold its last substring.
    lookahead = length + PADDING
    endpoints = (F.greatest(F.col("low") - lookahead, F.lit(0)), F.col("high") - 1)
    block_col = F.explode(
        F.sequence(*(_div(position, block_size) for position in endpoints))
    ).alias("block")

    def build_block(block: int, segments: Iterator[tuple]) -> Iterator[tuple]:
        segments, n_bytes = (
            sorted(segments),
            (shape.size_of(block) + lookahead) * symbol_bytes,
        )
        byte_offset = (block * block_size - segments[0][0]) * symbol_bytes
        concatenated = b"".join(symbols for _, symbols in segments)
        yield block, concatenated[byte_offset : byte_offset + n_bytes].ljust(
            n_bytes, b"\0"
        ), None

    def collect_runs(block: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        is_duplicate = np.zeros(block_size, bool)
        origins = []
        for records, position, origin in rows:
            if origin:
                origins.append(origin)
            else:
                is_duplicate[
                    (
                        RecordCodec(block_size).unpack([records])[0]
                        if records
                        else position
                    )
                ] = True
        origins.sort()
        for low, high in mask_to_ranges(is_duplicate):
            global_position = block * block_size + low
            offset, doc_id, start = origins[
                bisect_left(origins, [global_position + 1]) - 1
            ]
            yield doc_id, start, global_position - offset, global_position - offset + high - low

    segments = passages.join(passage_ranges, ["doc_id", "start"]).select(
        block_col, "low", "symbols"
    )
    blocks = sorter.work.store(map_groups(segments, build_block, BLOCK_SCHEMA))
    origins = passage_ranges.select(
        block_col, F.array("low", "doc_id", "start").alias("origin")
    )
    duplicate_starts = _find_duplicate_starts(blocks, shape, length, sorter)
    return map_groups(
        union_by_name([duplicate_starts, origins]), collect_runs, _RUNS_SCHEMA
    )


def _div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _find_duplicate_starts(
    blocks: DataFrame, shape: Shape, length: int, sorter: SuffixSorter
) -> DataFrame:
    """Return duplicate substring offsets per ``block``, as packed ``records`` or one ``position``.

    Adjacent suffixes are compared by 56-bit fingerprints of their prefixes. Since only neighbours
    are compared, the false positive probability is 2**-56 per suffix, regardless of corpus size.
    """
    symbol_bytes = RecordCodec(shape.bound).size

    def fingerprint_prefixes(
        packed: bytes, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.frombuffer(packed, f"<u{symbol_bytes}")
        ends = np.flatnonzero(symbols == shape.bound - 1)
        starts = starts[
            starts + length <= np.append(ends, len(symbols))[ends.searchsorted(starts)]
        ]
        return starts, (
            compute_fingerprints(packed, starts * symbol_bytes, length * symbol_bytes)
            >> 8
        ).view(np.int64)

    def compare_neighbours(
        positions: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[tuple]:
        run_starts = np.flatnonzero(change_mask(fingerprints))
        earliest = np.minimum.reduceat(positions, run_starts)
        duplicates = positions[
            positions > np.repeat(earliest, np.diff(run_starts, append=len(positions)))
        ]
        for block, records in RecordCodec(shape.block_size).route(
            *divmod(duplicates, shape.block_size)
        ):
            yield block, records, None, None
        # The first and last runs of equal prefixes may continue in an adjacent partition.
        for boundary_idx in (0, -1):
            block, position = divmod(int(earliest[boundary_idx]), shape.block_size)
            yield block, None, position, int(fingerprints[boundary_idx])

    schema = "block bigint, records binary, position bigint, prefix bigint"
    candidates = sorter.scan(
        blocks, shape, length, fingerprint_prefixes, compare_neighbours, schema
    )
    window_spec = Window.partitionBy("prefix").orderBy("block", "position")
    rank = F.rank().over(window_spec).alias("rank")
    boundary_candidates = candidates.filter("prefix IS NOT NULL").select(
        "block", "position", rank
    )
    local_duplicates = candidates.filter("prefix IS NULL").select("block", "records")
    return union_by_name(
        [local_duplicates, boundary_candidates.filter("rank > 1").drop("rank")]
    )
