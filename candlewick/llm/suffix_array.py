"""Distributed suffix sorting with the difference cover modulo 3 (DC3) algorithm.

Follows Kärkkäinen, Sanders and Burkhardt (2006), distributed as in Kulla and Sanders (2007).
The *sample* is the set of suffixes at positions 1 and 2 modulo 3. Their leading triples are sorted
and given lexicographic names, and the reduced string of names, two thirds as long, is sorted
recursively. Any two suffixes can then be compared by at most two symbols and one sample rank, which
is how the remaining third is merged in. Recursion stops once a few names cover the requested depth,
so suffixes are ordered by at least that many symbols.

Each string is stored as a staging table of blocks, and each sort is a sample sort: blocks
range-partition their packed records into buckets, and buckets send names or ranks back to blocks as
*replies*. A task holds one block or bucket in memory.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import RecordCodec, change_mask, radix_argsort
from candlewick.llm.staging import Workspace
from candlewick.llm.tasks import map_groups, map_rows

BLOCK_SYMBOLS = 600_000
BLOCK_SCHEMA = "block bigint, symbols binary, ranks binary"

# Values sent from one bucket to one block. They are local to the bucket, in ``[0, count)``.
_REPLY_SCHEMA = "block bigint, bucket bigint, count bigint, records binary"
_SAMPLES_PER_BLOCK = 512
_MAX_SAMPLES = 2_000_000
_SAMPLE_RESIDUES = (1, 2)
# Prefixes up to this length are sorted directly, which is cheaper than another recursion level.
_DIRECT_DEPTH = 4
# Each block overlaps the next by enough to read such a prefix. The rest of its padding is zeros.
_OVERLAP = _DIRECT_DEPTH - 1
PADDING = 16

Columns = list[np.ndarray]
# Takes a block's symbols and suffix offsets. Returns the offsets to keep and their 56-bit labels.
LabelFn = Callable[[bytes, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Shape:
    """Block layout of a string of ``length`` values in ``[1, bound)``. 0 is used for padding."""

    length: int
    bound: int
    block_size: int
    blocks: int

    @classmethod
    def of(cls, length: int, bound: int, block_size: int) -> "Shape":
        """Create the layout for a string. ``block_size`` must be a multiple of 3."""
        return cls(length, bound, block_size, -(-length // block_size))

    @property
    def third(self) -> int:
        """The number of positions per residue. Those past the end act as sentinels for the names."""
        return self.length // 3 + 1

    @property
    def ranks(self) -> "Shape":
        """The layout of the sample ranks: two for every three symbols of the same block."""
        return Shape(
            2 * self.third, 2 * self.third + 1, self.block_size // 3 * 2, self.blocks
        )

    def size_of(self, block: int) -> int:
        """Return the number of values in a block. The last block holds the remainder."""
        return (
            self.block_size
            if block < self.blocks - 1
            else self.length - block * self.block_size
        )

    def replies(
        self, bucket: int, count: int, positions: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``_REPLY_SCHEMA`` rows that assign ``values`` to ``positions`` in this string."""
        block_ids = np.minimum(positions // self.block_size, self.blocks - 1)
        offsets = positions - block_ids * self.block_size
        overlap_idx = np.flatnonzero((offsets < _OVERLAP) & (block_ids > 0))
        overlaps = (
            block_ids[overlap_idx] - 1,
            offsets[overlap_idx] + self.block_size,
            values[overlap_idx],
        )
        codec = RecordCodec(self.block_size + PADDING, count)
        for columns in ((block_ids, offsets, values), overlaps):
            for block, payload in codec.route(*columns):
                yield block, bucket, count, payload


@dataclass(frozen=True)
class _Block:
    """A task-side view of one ``BLOCK_SCHEMA`` row. Values are unpacked on demand."""

    shape: Shape
    number: int
    symbols: bytes
    ranks: bytes | None

    @property
    def start(self) -> int:
        return self.number * self.shape.block_size

    @property
    def size(self) -> int:
        """The number of positions in the block. The last block includes those past the end."""
        is_last = self.number == self.shape.blocks - 1
        return 3 * self.shape.third - self.start if is_last else self.shape.block_size

    def symbols_at(self, offsets: np.ndarray | slice) -> np.ndarray:
        return RecordCodec(self.shape.bound).take(self.symbols, offsets)

    def inside(self, offsets: np.ndarray) -> np.ndarray:
        """Drop offsets past the end of the string. ``offsets`` must be in ascending order."""
        return offsets[: np.searchsorted(offsets, self.shape.length - self.start)]

    def prefixes(self, offsets: np.ndarray, length: int = 3) -> Columns:
        """Return the ``length`` symbols starting at each offset, then its global position."""
        symbols = [self.symbols_at(offsets + shift) for shift in range(length)]
        return [*symbols, self.start + offsets]


@dataclass(frozen=True)
class _SampleSort:
    """Specification of one sample sort over the blocks of a string.

    ``read`` returns a block's records at the given offsets of one residue, with the first symbol as
    the first column. ``keys`` returns the sort keys for comparing records of one residue with those
    of another. Splitters have residue 1. With ``split_ties``, records equal to a splitter go to a
    dedicated bucket that is salted across tasks, so a hot key cannot overload one task.
    """

    records: RecordCodec
    residues: Sequence[int]
    read: Callable[[_Block, np.ndarray], Columns]
    keys: Callable[[Columns, int, int], Columns]
    split_ties: bool = False

    def deal(
        self, block: _Block, splitters: Columns, low: int, high: int
    ) -> Iterator[tuple]:
        """Partition a block's records in key ranges ``[low, high)`` by bucket and salt."""
        symbol_bounds = [0, *splitters[0].tolist(), block.shape.bound]
        for residue in self.residues:
            first_symbols = block.symbols_at(slice(residue, block.size, 3))
            candidates = np.flatnonzero(
                (symbol_bounds[low] <= first_symbols)
                & (first_symbols <= symbol_bounds[high])
            )
            columns = self.read(block, 3 * candidates + residue)
            if not len(columns[0]):
                continue
            # The sort is stable, so records equal to a splitter end up between its two copies.
            splitter_keys = self.keys(splitters, 1, residue)
            keys = self.keys(columns, residue, 1)
            order = radix_argsort(
                list(
                    map(
                        np.concatenate,
                        zip(splitter_keys, keys, splitter_keys, strict=True),
                    )
                )
            )
            order -= len(splitters[0])
            boundaries = np.flatnonzero(
                (order < 0) | (order >= len(columns[0]))
            ).tolist()
            rows = self.records.rows(columns).take(order, mode="clip")
            bucket_ranges = list(enumerate(pairwise([-1, *boundaries, len(order)])))
            for bucket, (prev_boundary, end) in bucket_ranges[2 * low : 2 * high]:
                if prev_boundary + 1 < end:
                    is_tie = (
                        self.split_ties
                        and prev_boundary >= 0
                        and order[prev_boundary] < 0
                    )
                    salt = block.number if is_tie else 0
                    yield bucket, salt, residue, rows[prev_boundary + 1 : end].tobytes()


def _triple_keys(columns: Columns, *_: int) -> Columns:
    return columns[:3]


def _suffix_keys(columns: Columns, residue: int, other: int) -> Columns:
    """Return the sort keys for comparing suffixes of ``residue`` with suffixes of ``other``.

    The keys are the symbols before the first shift that puts both residues in the sample, followed
    by the sample rank at that shift.
    """
    shifts = [shift for shift in range(3) if (residue + shift) % 3]
    shift = next(shift for shift in shifts if (other + shift) % 3)
    return [*columns[:shift], columns[2 + shifts.index(shift)]]


def _compute_merge_positions(
    left: Columns, right: Columns
) -> tuple[np.ndarray, np.ndarray]:
    """Return each left key's merged position and the number of left keys before each right key."""
    order = radix_argsort(list(map(np.append, left, right)))
    n_left = len(left[0])
    is_left = order < n_left
    counts = np.empty_like(order)
    left_positions = np.flatnonzero(is_left)
    right_positions = np.flatnonzero(~is_left)
    counts[order[left_positions]] = left_positions
    counts[order[right_positions]] = right_positions - np.arange(len(right_positions))
    return counts[:n_left], counts[n_left:]


def _compute_merged_ranks(suffixes: list[Columns]) -> np.ndarray:
    """Compute zero-based ranks for suffixes of residues 0, 1 and 2 using three pairwise merges."""
    ranks = [0, 0, 0]
    for left, right in ((0, 1), (1, 2), (2, 0)):
        positions, n_preceding = _compute_merge_positions(
            _suffix_keys(suffixes[left], left, right),
            _suffix_keys(suffixes[right], right, left),
        )
        ranks[left], ranks[right] = ranks[left] + positions, ranks[right] + n_preceding
    return np.concatenate(ranks)


def _pop_and_concat_column(
    records_by_residue: list[Columns], column_idx: int
) -> np.ndarray:
    """Concatenate one column across residues, dropping the source arrays to free memory."""
    concatenated = np.concatenate(
        [columns[column_idx] for columns in records_by_residue]
    )
    for columns in records_by_residue:
        columns[column_idx] = None
    return concatenated


class SuffixSorter:
    """Sorts suffixes, shuffling in sequential waves of about ``wave_bytes`` to limit disk usage."""

    def __init__(self, workspace: Workspace, wave_bytes: int):
        self.work, self.wave_bytes = workspace, wave_bytes

    def scan(
        self,
        blocks: DataFrame,
        shape: Shape,
        depth: int,
        label: LabelFn,
        visit: Callable[[np.ndarray, np.ndarray], Iterator[tuple]],
        schema: str,
    ) -> DataFrame:
        """Call ``visit`` with the positions and labels of each range partition of the suffix array.

        ``blocks`` must be a workspace table with ``BLOCK_SCHEMA``. This call releases it.
        """

        def visit_bucket(_: int, suffixes: list[Columns]) -> Iterator[tuple]:
            order = radix_argsort([_compute_merged_ranks(suffixes)])
            return visit(
                _pop_and_concat_column(suffixes, 4)[order],
                _pop_and_concat_column(suffixes, 5)[order],
            )

        ranked_blocks = self._rank_sample(blocks, shape, depth)
        return self._merge(ranked_blocks, shape, visit_bucket, schema, label)

    def _rank_sample(self, blocks: DataFrame, shape: Shape, depth: int) -> DataFrame:
        """Return the blocks with their sample suffix ranks added, and release the input table."""
        naming_fn = (
            self._spell_triples if shape.bound**3 < 2**24 else self._name_triples
        )
        names, reduced_shape = naming_fn(blocks, shape)
        depth = -(-depth // 3)

        def emit_ranks(
            bucket: int, positions: np.ndarray, ranks: np.ndarray
        ) -> Iterator[tuple]:
            interleaved = np.where(
                positions < shape.third,
                2 * positions,
                2 * (positions - shape.third) + 1,
            )
            return shape.ranks.replies(bucket, len(ranks), interleaved, ranks)

        def rank_bucket(bucket: int, suffixes: list[Columns]) -> Iterator[tuple]:
            return emit_ranks(
                bucket,
                _pop_and_concat_column(suffixes, 4),
                _compute_merged_ranks(suffixes),
            )

        if depth > _DIRECT_DEPTH:
            replies = self._merge(
                self._rank_sample(names, reduced_shape, depth),
                reduced_shape,
                rank_bucket,
            )
        else:
            replies = self._rank_directly(names, reduced_shape, depth, emit_ranks)
        return self._assemble(
            replies, shape.ranks, self._first_values(replies)[0], blocks
        )

    def _name_triples(self, blocks: DataFrame, shape: Shape) -> tuple[DataFrame, Shape]:
        """Build the reduced string: names of the triples at positions 1 modulo 3, then at 2."""
        provisional_shape = Shape.of(2 * shape.third, 0, shape.block_size)

        def to_reduced_positions(mod1: Columns, mod2: Columns) -> np.ndarray:
            return np.append(mod1[3] // 3, mod2[3] // 3 + shape.third)

        def assign_names(bucket: int, triples: list[Columns]) -> Iterator[tuple]:
            symbols = [_pop_and_concat_column(triples, column) for column in range(3)]
            order = radix_argsort(symbols)
            names = np.cumsum(change_mask(*(column[order] for column in symbols))) - 1
            return provisional_shape.replies(
                bucket,
                int(names[-1]) + 1,
                to_reduced_positions(*triples[1:])[order],
                names,
            )

        codec = RecordCodec(*[shape.bound] * 3, 3 * shape.third)
        sort_spec = _SampleSort(
            codec, _SAMPLE_RESIDUES, _Block.prefixes, _triple_keys, split_ties=True
        )
        replies = self._sample_sort(
            blocks, shape, sort_spec, assign_names, _REPLY_SCHEMA
        )
        bucket_offsets, bound = self._first_values(replies)
        reduced_shape = Shape.of(provisional_shape.length, bound, shape.block_size)
        return self._assemble(replies, reduced_shape, bucket_offsets), reduced_shape

    def _spell_triples(
        self, blocks: DataFrame, shape: Shape
    ) -> tuple[DataFrame, Shape]:
        """Name triples over a small alphabet by encoding each as an order-preserving integer."""
        reduced_shape = Shape.of(2 * shape.third, shape.bound**3 + 1, shape.block_size)
        codec = RecordCodec(reduced_shape.bound)
        block_size = reduced_shape.block_size

        def encode_triples(rows: Iterator[tuple]) -> Iterator[tuple]:
            for block in (_Block(shape, *row) for row in rows):
                for residue in _SAMPLE_RESIDUES:
                    a, b, c, _ = block.prefixes(np.arange(residue, block.size, 3))
                    names = (a * shape.bound + b) * shape.bound + c + 1
                    start = (residue - 1) * shape.third + block.start // 3
                    first_block = max(start - _OVERLAP, 0) // block_size
                    last_block = (start + len(names) - 1) // block_size
                    for target_block in range(first_block, last_block + 1):
                        offset = start - target_block * block_size
                        chunk = names[max(-offset, 0) : block_size + _OVERLAP - offset]
                        yield target_block, offset, codec.pack(chunk)

        def concat_chunks(block: int, chunks: Iterator[tuple]) -> Iterator[tuple]:
            names = b"".join(chunk for _, chunk in sorted(chunks))
            yield block, names.ljust(
                (reduced_shape.size_of(block) + PADDING) * codec.size, b"\0"
            ), None

        chunks = map_rows(
            blocks, encode_triples, "block bigint, offset bigint, names binary"
        )
        return (
            self.work.store(map_groups(chunks, concat_chunks, BLOCK_SCHEMA)),
            reduced_shape,
        )

    def _rank_directly(
        self, blocks: DataFrame, shape: Shape, depth: int, emit_ranks: Callable
    ) -> DataFrame:
        """Rank all suffixes by their first ``depth`` symbols, then by position (the base case)."""

        def read_prefixes(block: _Block, offsets: np.ndarray) -> Columns:
            return block.prefixes(block.inside(offsets), depth)

        def rank_bucket(bucket: int, prefixes: list[Columns]) -> Iterator[tuple]:
            columns = [
                _pop_and_concat_column(prefixes, column) for column in range(depth + 1)
            ]
            order = radix_argsort(columns)
            return emit_ranks(bucket, columns[depth][order], np.arange(len(order)))

        codec = RecordCodec(*[shape.bound] * depth, shape.length)
        sort_spec = _SampleSort(
            codec, range(3), read_prefixes, lambda columns, *_: columns
        )
        replies = self._sample_sort(
            blocks, shape, sort_spec, rank_bucket, _REPLY_SCHEMA
        )
        self.work.release(blocks)
        return replies

    def _merge(
        self,
        blocks: DataFrame,
        shape: Shape,
        process_bucket: Callable,
        schema: str = _REPLY_SCHEMA,
        label: LabelFn | None = None,
    ) -> DataFrame:
        """Sort all suffixes as records of two symbols, the next two sample ranks and a position."""
        bounds = [shape.bound] * 2 + [shape.ranks.bound] * 2 + [shape.length]

        def read_suffixes(block: _Block, offsets: np.ndarray) -> Columns:
            offsets = block.inside(offsets)
            offsets, *labels = label(block.symbols, offsets) if label else [offsets]
            a, b, positions = block.prefixes(offsets, 2)
            rank_offsets = 2 * offsets // 3
            rank_codec = RecordCodec(shape.ranks.bound)
            next_ranks = (
                rank_codec.take(block.ranks, idx)
                for idx in (rank_offsets, rank_offsets + 1)
            )
            return [a, b, *next_ranks, positions, *labels]

        codec = RecordCodec(*bounds, 2**56) if label else RecordCodec(*bounds)
        sort_spec = _SampleSort(codec, range(3), read_suffixes, _suffix_keys)
        # The final merge sends no ranks back, so its waves can be twice as large.
        result = self._sample_sort(
            blocks, shape, sort_spec, process_bucket, schema, room=2 if label else 1
        )
        self.work.release(blocks)
        return result

    def _sample_sort(
        self,
        blocks: DataFrame,
        shape: Shape,
        sort_spec: _SampleSort,
        process_bucket: Callable,
        schema: str,
        room: int = 1,
    ) -> DataFrame:
        """Range-partition the records into buckets and store the output of ``process_bucket``.

        ``process_bucket`` receives each bucket's number and its records grouped by residue.
        """
        splitters = self._splitters(blocks, shape, sort_spec)
        n_ranges = len(splitters[0]) + 1

        def reduce_bucket(shuffle_key: int, rows: Iterator[tuple]) -> Iterator[tuple]:
            by_residue = [[], [], []]
            for residue, payload in rows:
                by_residue[residue].append(payload)
            by_residue = list(map(sort_spec.records.unpack, by_residue))
            return process_bucket(shuffle_key % (2 * n_ranges), by_residue)

        def build_wave(low: int, high: int) -> DataFrame:
            def partition_records(rows: Iterator[tuple]) -> Iterator[tuple]:
                for row in rows:
                    for bucket, salt, *fields in sort_spec.deal(
                        _Block(shape, *row), splitters, low, high
                    ):
                        yield bucket + 2 * n_ranges * salt, *fields

            keyed_records = map_rows(
                blocks, partition_records, "target bigint, residue int, records binary"
            )
            return map_groups(keyed_records, reduce_bucket, schema)

        wave_ranges = self._waves(
            len(sort_spec.residues) * shape.third * sort_spec.records.size // room,
            n_ranges,
        )
        return self.work.store(*(build_wave(low, high) for low, high in wave_ranges))

    def _splitters(
        self, blocks: DataFrame, shape: Shape, sort_spec: _SampleSort
    ) -> Columns:
        """Sample splitters that give ranges of about one block. They only affect load balance."""
        if shape.blocks == 1:
            return sort_spec.records.unpack([])
        samples_per_block = max(
            2, min(_SAMPLES_PER_BLOCK, _MAX_SAMPLES // shape.blocks)
        )

        def sample_records(rows: Iterator[tuple]) -> Iterator[tuple]:
            for block in (_Block(shape, *row) for row in rows):
                rng = np.random.default_rng(block.number)
                triple_idx = rng.integers(block.size // 3, size=samples_per_block)
                columns = sort_spec.read(block, 3 * np.sort(triple_idx) + 1)
                if len(columns[0]):
                    yield (sort_spec.records.pack(*columns),)

        samples = map_rows(blocks, sample_records, "records binary").collect()
        columns = sort_spec.records.unpack(sorted(row.records for row in samples))
        splitter_idx = radix_argsort(sort_spec.keys(columns, 1, 1))[
            samples_per_block::samples_per_block
        ]
        return [column[splitter_idx] for column in columns]

    def _waves(self, total_bytes: int, n_partitions: int) -> list[tuple[int, int]]:
        n_waves = min(n_partitions, max(1, math.ceil(total_bytes / self.wave_bytes)))
        return list(
            pairwise(n_partitions * wave // n_waves for wave in range(n_waves + 1))
        )

    @staticmethod
    def _first_values(replies: DataFrame) -> tuple[dict[int, int], int]:
        """Return each bucket's 1-based global offset and an exclusive upper bound on all values."""
        counts = dict(sorted(replies.select("bucket", "count").distinct().collect()))
        *bucket_offsets, bound = accumulate(counts.values(), initial=1)
        return dict(zip(counts, bucket_offsets, strict=True)), bound

    def _assemble(
        self,
        replies: DataFrame,
        shape: Shape,
        bucket_offsets: dict,
        blocks: DataFrame | None = None,
    ) -> DataFrame:
        """Assemble replies into the symbols of new blocks, or the ranks of ``blocks`` if given.

        The input tables are released.
        """

        def build_block(block: int, rows: Iterator[tuple]) -> Iterator[tuple]:
            values = np.zeros(shape.size_of(block) + PADDING, np.int64)
            symbols = None
            for bucket, count, payload in rows:
                if bucket is None:
                    symbols = payload
                else:
                    offsets, local_values = RecordCodec(
                        shape.block_size + PADDING, count
                    ).unpack([payload])
                    values[offsets] = bucket_offsets[bucket] + local_values
            packed = RecordCodec(shape.bound).pack(values)
            yield (block, symbols, packed) if symbols else (block, packed, None)

        block_inputs = replies
        if blocks is not None:
            block_symbols = blocks.select("block", F.col("symbols").alias("records"))
            block_inputs = replies.unionByName(block_symbols, allowMissingColumns=True)
        reply_bytes = RecordCodec(shape.block_size, shape.block_size).size
        wave_ranges = self._waves(shape.length * reply_bytes, shape.blocks)
        waves = (
            block_inputs.filter(F.col("block").between(low, high - 1))
            for low, high in wave_ranges
        )
        assembled = self.work.store(
            *(map_groups(wave, build_block, BLOCK_SCHEMA) for wave in waves)
        )
        for table in (replies, blocks) if blocks is not None else (replies,):
            self.work.release(table)
        return assembled
