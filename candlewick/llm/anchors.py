"""Corpus-wide matching of anchors, which are short hashed substrings.

Every anchor is a probe, and some are also *indexed*. Anchors are hash-partitioned into buckets as
packed records of about ten bytes. Hashes are truncated, so hits are only candidates: false
positives are possible, but false negatives are not.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.arrays import RecordCodec, change_mask, mix64, radix_argsort
from candlewick.llm.tasks import iter_batches, map_groups, map_rows

BUCKET_ANCHORS = 500_000
# An anchor is hot if its count exceeds these thresholds, per batch of texts or corpus-wide.
_BATCH_HOT_ANCHOR_THRESHOLD = 4
_HOT_ANCHOR_THRESHOLD = 16

_PROBE, _INDEXED, _KNOWN_COMMON = range(3)
NO_SOURCE = -1

# Extracts the anchors of one text as (hashes, positions, is_indexed).
AnchorExtractor = Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Batch version, with a fourth array holding the index of each anchor's text within the batch.
BatchAnchorExtractor = Callable[[Sequence[bytes]], tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class CorpusSize:
    """Corpus statistics used to size records and buckets."""

    total_bytes: int
    longest: int
    lowest_id: int
    highest_id: int

    @classmethod
    def of(cls, texts: DataFrame) -> "CorpusSize":
        """Compute the statistics from the output of ``corpus.to_utf8_texts``."""
        size = F.length("text")
        stats = texts.agg(
            F.sum(size), F.max(size), F.min("doc_id"), F.max("doc_id")
        ).first()
        return cls(*(value or 0 for value in stats))


def find_anchor_hits(
    texts: DataFrame,
    size: CorpusSize,
    extract_anchors: AnchorExtractor,
    bytes_per_anchor: float,
) -> DataFrame:
    """Find all occurrences of repeated indexed anchors, including the indexed occurrences.

    Returns ``doc_id``, ``position``, ``source_id`` and ``source_position``. The source is the first
    indexed occurrence. If an anchor is hot, or is indexed more than once in the documents before
    one of its occurrences, ``source_position`` is ``NO_SOURCE`` and its occurrences are not paired.
    """

    def extract_batch(batch: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        anchors = list(map(extract_anchors, batch))
        text_indices = np.repeat(
            np.arange(len(batch)), [len(hashes) for hashes, _, _ in anchors]
        )
        return *map(np.concatenate, zip(*anchors, strict=True)), text_indices

    def emit_hits(
        hashes: np.ndarray, doc_ids: np.ndarray, packed_positions: np.ndarray
    ) -> Iterator[tuple]:
        yield _build_hits(
            hashes,
            doc_ids + size.lowest_id,
            packed_positions >> 2,
            packed_positions & 3,
        )

    columns = ("doc_id", "position", "source_id", "source_position")
    schema = ", ".join(f"{name} array<bigint>" for name in columns)
    hit_arrays = _match_anchors(
        texts,
        size,
        _estimate_num_buckets(texts, size, bytes_per_anchor),
        extract_batch,
        emit_hits,
        schema,
    )
    return hit_arrays.select(F.inline(F.arrays_zip(*columns)))


def find_repeated_spans(
    texts: DataFrame,
    size: CorpusSize,
    extract_anchors: BatchAnchorExtractor,
    bytes_per_anchor: float,
    gap: int,
) -> DataFrame:
    """Find spans in which consecutive repeated anchors are at most ``gap`` apart.

    Returns one row per document that has a span: ``doc_id``, and the positions of each span's first
    and last anchors as ``firsts`` and ``lasts``. Hits stay packed and are never exploded into rows.
    """
    buckets = _estimate_num_buckets(texts, size, bytes_per_anchor)
    codec = RecordCodec(size.highest_id - size.lowest_id + 1, size.longest + 1)

    def emit_hits(
        hashes: np.ndarray, doc_ids: np.ndarray, packed_positions: np.ndarray
    ) -> Iterator[tuple]:
        hits = _find_repeated_indices(hashes, packed_positions & 3)
        doc_buckets = mix64(doc_ids[hits].view(np.uint64)) % buckets
        return codec.route(doc_buckets, doc_ids[hits], packed_positions[hits] >> 2)

    def build_spans(_: int, messages: Iterator[tuple]) -> Iterator[tuple]:
        doc_ids, positions = codec.unpack(message for (message,) in messages)
        order = radix_argsort(
            [doc_ids >> 32 & 2**32 - 1, doc_ids & 2**32 - 1, positions]
        )
        doc_ids = doc_ids[order] + size.lowest_id
        positions = positions[order]
        is_start = change_mask(doc_ids) | (np.diff(positions, prepend=0) > gap)
        doc_ids = doc_ids[is_start]
        firsts = positions[is_start]
        lasts = positions[np.roll(is_start, -1)]
        for start, end in pairwise(
            [*np.flatnonzero(change_mask(doc_ids)), len(doc_ids)]
        ):
            yield doc_ids[start], firsts[start:end], lasts[start:end]

    hits = _match_anchors(
        texts, size, buckets, extract_anchors, emit_hits, "lane bigint, records binary"
    )
    return map_groups(
        hits, build_spans, "doc_id bigint, firsts array<bigint>, lasts array<bigint>"
    )


def _estimate_num_buckets(
    texts: DataFrame, size: CorpusSize, bytes_per_anchor: float
) -> int:
    min_buckets = math.ceil(size.total_bytes / bytes_per_anchor / BUCKET_ANCHORS)
    return max(
        min_buckets, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _match_anchors(
    texts: DataFrame,
    size: CorpusSize,
    buckets: int,
    extract_anchors: BatchAnchorExtractor,
    emit_hits: Callable[[np.ndarray, np.ndarray, np.ndarray], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Shuffle anchors by hash, and pass their hashes, ids and packed positions to ``emit_hits``.

    Hashes are truncated to 32 bits, and document ids are relative to the lowest id. A packed
    position is ``position << 2 | role``.
    """
    codec = RecordCodec(
        2**32, size.highest_id - size.lowest_id + 1, 4 * (size.longest + 1)
    )

    def partition_anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in iter_batches(rows):
            batch_ids, batch_texts = zip(*batch, strict=True)
            hashes, positions, is_indexed, text_indices = extract_anchors(batch_texts)
            doc_ids = (np.array(batch_ids) - size.lowest_id)[text_indices]
            hashes = (mix64(hashes) >> 1).view(np.int64)
            is_hot, needs_salt = _find_hot_anchors_in_batch(hashes)
            roles = np.where(is_hot, _KNOWN_COMMON, is_indexed)
            # One occurrence is enough to flag a hot anchor in its own bucket, so salt the rest.
            bucket_ids = ((hashes >> 32) + needs_salt * (doc_ids % buckets)) % buckets
            yield from codec.route(
                bucket_ids, hashes & (2**32 - 1), doc_ids, positions << 2 | roles
            )

    def match_bucket(_: int, messages: Iterator[tuple]) -> Iterator[tuple]:
        buffer = []
        for batch in iter_batches(messages, 2 * BUCKET_ANCHORS * codec.size):
            if buffer:
                flushed, retained = _split_hot_anchors(*codec.unpack(buffer))
                yield from emit_hits(*flushed)
                buffer = [codec.pack(*retained)]
            buffer += [message for (message,) in batch]
        yield from emit_hits(*codec.unpack(buffer))

    # Routing depends on which texts share a batch, so a retried task must see the same order.
    bucketed = map_rows(
        texts.sortWithinPartitions("doc_id"),
        partition_anchors,
        "bucket bigint, records binary",
    )
    return map_groups(bucketed, match_bucket, schema)


def _group_sizes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the number of rows with its key and whether it is the first of them."""
    order = radix_argsort([keys])
    is_group_start = change_mask(keys[order])
    counts = np.diff(np.flatnonzero(is_group_start), append=len(keys))
    sizes = np.empty_like(order)
    is_first = np.empty_like(is_group_start)
    sizes[order], is_first[order] = np.repeat(counts, counts), is_group_start
    return sizes, is_first


def _find_hot_anchors_in_batch(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes, is_first = _group_sizes(hashes)
    return (
        sizes > _BATCH_HOT_ANCHOR_THRESHOLD,
        (sizes > _BATCH_HOT_ANCHOR_THRESHOLD) & ~is_first,
    )


def _split_hot_anchors(
    hashes: np.ndarray, doc_ids: np.ndarray, packed_positions: np.ndarray
) -> tuple[list, list]:
    """Split off all but one occurrence of each hot anchor, so skew cannot exhaust task memory."""
    sizes, is_first = _group_sizes(hashes)
    columns = (
        hashes,
        doc_ids,
        np.where(
            sizes > _HOT_ANCHOR_THRESHOLD,
            packed_positions & ~3 | _KNOWN_COMMON,
            packed_positions,
        ),
    )
    can_flush = (sizes > _HOT_ANCHOR_THRESHOLD) & ~is_first
    return [column[can_flush] for column in columns], [
        column[~can_flush] for column in columns
    ]


def _find_repeated_indices(hashes: np.ndarray, roles: np.ndarray) -> np.ndarray:
    return np.flatnonzero((_group_sizes(hashes)[0] > 1) | (roles == _KNOWN_COMMON))


def _build_hits(
    hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray, roles: np.ndarray
) -> tuple:
    repeated = _find_repeated_indices(hashes, roles)
    # Within each hash, sort by role (hot, indexed, probe), then by document and position.
    order = repeated[
        np.lexsort([key[repeated] for key in (positions, doc_ids, -roles, hashes)])
    ]
    hashes, doc_ids, positions, roles = (
        hashes[order],
        doc_ids[order],
        positions[order],
        roles[order],
    )
    first = np.flatnonzero(change_mask(hashes))
    sizes = np.diff(first, append=len(hashes))
    second = first + (sizes > 1)
    max_doc_ids = np.maximum.reduceat(doc_ids, first)
    has_two_sources = (roles[second] == _INDEXED) & (doc_ids[second] < max_doc_ids)
    is_unpaired = (
        has_two_sources
        | (roles[first] == _KNOWN_COMMON)
        | (sizes > _HOT_ANCHOR_THRESHOLD)
    )
    sources = (doc_ids[first], np.where(is_unpaired, NO_SOURCE, positions[first]))
    is_hit = np.repeat(roles[first] != _PROBE, sizes)
    return (
        doc_ids[is_hit],
        positions[is_hit],
        *(np.repeat(column, sizes)[is_hit] for column in sources),
    )


def filter_seen_in_earlier_document(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose ``key`` also occurs with a smaller ``doc_id``.

    Runs in two stages so that a skewed key never lands in a single task. Rows are first compared
    within partitions salted by ``doc_id``, and only each one's earliest rows are compared globally.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(num_salts))
    doc_id = F.col("doc_id")
    min_doc_id = F.min("doc_id")
    locally_flagged = df.withColumn(
        "lost", doc_id > min_doc_id.over(Window.partitionBy(*key, salt))
    )
    global_window = Window.partitionBy(*key, F.when(F.col("lost"), salt))
    flagged = locally_flagged.withColumn(
        "lost", F.col("lost") | (doc_id > min_doc_id.over(global_window))
    )
    return flagged.filter("lost").drop("lost")
