"""NumPy helpers that run inside tasks: hashing, sorting, and packing records for a shuffle."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import xxhash

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_CACHE_CHUNK_ROWS = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, doubling the window on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        left = values[:-step] * GOLDEN_GAMMA
        left ^= left >> 29
        left *= GOLDEN_GAMMA
        values = left + values[step:]
        current_width = current_width + step
    return values


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width``, doubling the window on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def compute_fingerprints(text: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each start offset. At least eight more bytes must follow them."""
    num_words = -(-width // 8)
    windows = np.ndarray(
        len(text) - 8 * num_words + 1, f"V{8 * num_words}", text, strides=(1,)
    )
    factors = np.cumprod(np.full(num_words, GOLDEN_GAMMA))
    hashes = np.empty(len(starts), np.uint64)
    for offset in range(0, len(starts), _CACHE_CHUNK_ROWS):
        rows = (
            windows[starts[offset : offset + _CACHE_CHUNK_ROWS]]
            .view("<u8")
            .reshape(-1, num_words)
        )
        rows[:, -1] &= 2**64 - 1 >> 8 * (-width % 8)
        rows ^= rows >> 32
        rows *= GOLDEN_GAMMA
        rows ^= rows >> 32
        hashes[offset : offset + _CACHE_CHUNK_ROWS] = rows @ factors
    return hashes


def ranges_to_mask(
    starts: Sequence[int], ends: Sequence[int], length: int
) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true inside any of the half-open ranges."""
    start_counts = np.bincount(
        np.clip(np.asarray(starts, int), 0, length), minlength=length + 1
    )
    end_counts = np.bincount(
        np.clip(np.asarray(ends, int), 0, length), minlength=length + 1
    )
    return np.cumsum(start_counts - end_counts)[:length] > 0


def mask_to_ranges(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return each run of true values in a mask as a half-open range."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges, and return them in ascending order."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        elif start < end:
            merged.append((start, end))
    return merged


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def radix_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the stable lexicographic sort order for rows of non-negative 64-bit integers.

    Uses a radix sort with very wide digits. Each digit is packed with its row index into one
    integer, because sorting values is several times faster than ``argsort``.
    """
    index = order = np.arange(len(columns[0]))
    index_bits = len(index).bit_length()
    for digit in _radix_digits(columns, 63 - index_bits) if len(index) else ():
        packed = digit if order is index else digit.take(order)
        packed <<= index_bits
        packed |= index
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = packed if order is index else order.take(packed)
    return order


def _radix_digits(
    columns: Sequence[np.ndarray], digit_bits: int
) -> Iterator[np.ndarray]:
    """Yield radix digits, least significant first, skipping high bits that all rows share."""
    digit, used_bits = None, 0
    for column in reversed(columns):
        column = column - column.min()
        remaining_bits = int(column.max()).bit_length()
        while remaining_bits:
            chunk_bits = min(remaining_bits, digit_bits - used_bits)
            chunk = column
            if chunk_bits < remaining_bits:
                chunk = column & ((1 << chunk_bits) - 1)
                column = column >> chunk_bits
            if used_bits:
                chunk <<= used_bits
                chunk |= digit
            digit = chunk
            remaining_bits = remaining_bits - chunk_bits
            used_bits = used_bits + chunk_bits
            if used_bits == digit_bits:
                yield digit
                used_bits = 0
    if used_bits:
        yield digit


class RecordCodec:
    """Packs rows of bounded non-negative integers into as few bytes as the bounds allow.

    This lets a single Spark row carry all the records that a task sends to one partition.
    """

    def __init__(self, *bounds: int):
        self._widths = [(max(bound - 1, 1).bit_length() + 7) // 8 for bound in bounds]
        *self._offsets, self.size = accumulate(self._widths, initial=0)

    def rows(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Encode non-empty columns as an array of fixed-width records."""
        records = np.empty(len(columns[0]), f"V{self.size}")
        for column, width, offset in zip(
            columns, self._widths, self._offsets, strict=True
        ):
            values = np.ascontiguousarray(column, "<i8")
            # Copying whole 64-bit words is fastest; later columns overwrite the excess bytes.
            dtype = "<i8" if offset + 8 <= self.size else f"V{width}"
            low_bytes = np.ndarray(len(records), dtype, values, strides=(8,))
            np.ndarray(len(records), dtype, records, offset, (self.size,))[
                :
            ] = low_bytes
        return records

    def pack(self, *columns: np.ndarray) -> bytes:
        """Serialize all rows into one message. Requires at least one row."""
        return self.rows(columns).tobytes()

    def route(
        self, partition_ids: np.ndarray, *columns: np.ndarray
    ) -> Iterator[tuple[int, bytes]]:
        """Yield ``(partition_id, message)`` for each distinct partition, preserving row order."""
        if len(partition_ids):
            partition_ids = partition_ids.astype(
                np.min_scalar_type(partition_ids.max())
            )
            order = partition_ids.argsort(kind="stable")
            partition_ids = partition_ids[order]
            records = self.rows(columns).take(order)
            starts = np.flatnonzero(change_mask(partition_ids)).tolist()
            for start, end in zip(starts, [*starts[1:], len(records)], strict=True):
                yield int(partition_ids[start]), records[start:end].tobytes()

    def take(self, message: bytes, index: np.ndarray | slice) -> np.ndarray:
        """Read the values at ``index`` from a one-column message, except its last eight bytes."""
        words = np.ndarray(
            (len(message) - 8) // self.size + 1, "<u8", message, 0, (self.size,)
        )
        return (words[index] & (256**self.size - 1)).view("<i8")

    def unpack(self, messages: Iterable[bytes]) -> list[np.ndarray]:
        """Deserialize the messages into one array per column."""
        data = b"".join([*messages, bytes(self.size + 8)])
        num_records = (len(data) - 8) // self.size - 1
        return [
            (
                np.ndarray(num_records, "<u8", data, offset, (self.size,))
                & (256**width - 1)
            ).view("<i8")
            for width, offset in zip(self._widths, self._offsets, strict=True)
        ]
