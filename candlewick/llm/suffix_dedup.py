"""Byte-level exact substring deduplication using a distributed suffix array.

Equal substrings are adjacent in suffix order, so comparing adjacent prefixes finds all duplicates.
Suffix sorting is expensive, so two prefilters drop input that cannot affect the result: duplicate
copies of a whole text, and regions whose minimizers are unique in the corpus. Equal substrings have
the same minimizer (Schleimer et al., 2003), so no substring of such a region occurs twice.

The remaining text is suffix-sorted twice. The first pass runs on phrases (content-defined chunks),
a sequence about 1/13 as long, and finds the interiors of long repeats. These contain no first
occurrences, so the second, byte-level pass can skip them. That pass resolves everything else: short
repeats and the exact boundaries of long ones.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import alias_columns
from candlewick.llm.anchors import (
    CorpusSize,
    filter_seen_in_earlier_document,
    find_repeated_spans,
)
from candlewick.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    compute_fingerprints,
    merge_ranges,
    rolling_min,
    hash_words,
)
from candlewick.llm.corpus import filter_by_ids, to_utf8_texts, exclude_by_ids
from candlewick.llm.staging import Workspace, materialize
from candlewick.llm.suffix_array import BLOCK_SYMBOLS, SuffixSorter
from candlewick.llm.suffix_repeats import later_runs
from candlewick.llm.tasks import map_rows

# Each byte maps to the symbol byte + 1. UTF-8 never uses bytes >= 0xF5, so the symbol for 0xF5 is
# free to terminate a passage.
_BYTE_SENTINEL = 0xF6
_BYTE_SYMBOLS = bytes(min(byte + 1, _BYTE_SENTINEL) for byte in range(256))
# Phrases are hashed to symbols below this sentinel.
_PHRASE_SENTINEL = 2**62 - 1
# Number of consecutive phrases compared at a time. They span about 1.5 times the match length.
_MIN_REPEAT_PHRASES = 12
_MIN_WAVE_BYTES = 256 * 2**20
_HASH_MULTIPLIER = np.uint32(GOLDEN_GAMMA >> 32)
# Select minimizers in batches of this many positions, so a position and a 16-bit hash fit a uint32.
_POSITION_RANGE = 2**16

_RESULT_SCHEMA = "doc_id bigint, kept binary, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_strings(
    docs: DataFrame, length: int = 100, block_size: int = BLOCK_SYMBOLS
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller start offset in the same document. Occurrences
    may overlap but never cross documents, and all are matched against the original input. Returns
    ``doc_id``, ``kept`` (binary, since a removal may split a character), ``n_bytes`` and ``spans``
    (the maximal removed ranges).

    The output has one row per document from ``corpus.deduplicate_by_id``. Null text is treated as
    empty, and texts shorter than ``length`` are unchanged. Among identical texts, the smallest id
    is the first occurrence. Texts are read in full, and other columns are ignored. ``block_size``
    is the minimum number of symbols a task sorts at a time.
    """
    if length < 1 or block_size < 3 or block_size % 3:
        raise ValueError(
            "length must be positive, and block_size a positive multiple of 3"
        )
    texts = to_utf8_texts(docs)
    size = CorpusSize.of(texts)

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, starts, ends in rows:
            spans = merge_ranges(zip(starts or (), ends or (), strict=True))
            kept_bytes = b"".join(
                text[start:end] for start, end in _complement_ranges(spans, len(text))
            )
            yield doc_id, kept_bytes, len(text), spans

    with Workspace(docs.sparkSession, "suffix-dedup") as workspace:
        full_text_cols = alias_columns(
            start=F.lit(0), end=F.length("text"), digest=F.sha2("text", 256)
        )
        eligible_docs = texts.select("doc_id", *full_text_cols).filter(
            F.col("end") >= length
        )
        duplicate_docs = workspace.store(
            filter_seen_in_earlier_document(eligible_docs, ["digest"]).drop("digest")
        )
        passages = _find_candidate_passages(
            exclude_by_ids(texts, duplicate_docs), size, length, workspace
        )
        # Waves of half the corpus keep the shuffle files of all levels close to the corpus size.
        sorter = SuffixSorter(workspace, max(size.total_bytes // 2, _MIN_WAVE_BYTES))
        long_repeats, remaining_passages = _split_off_long_repeats(
            passages, length, block_size, sorter
        )
        byte_repeats = later_runs(
            remaining_passages, _BYTE_SENTINEL + 1, length, block_size, sorter
        )
        byte_repeats = byte_repeats.selectExpr(
            "doc_id", "start + low", f"start + high + {length - 1}"
        )
        spans = duplicate_docs.union(long_repeats).union(byte_repeats)
        agg_exprs = (F.collect_list(name).alias(name) for name in ("start", "end"))
        spans = materialize(spans.groupBy("doc_id").agg(*agg_exprs), "repeated-strings")
    return map_rows(texts.join(spans, "doc_id", "left"), remove_spans, _RESULT_SCHEMA)


def compute_minimizers(
    text: bytes, width: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and start offsets of the minimizers of ``text``.

    Each window of ``choices`` consecutive ``width``-byte substrings selects the one whose first
    four bytes hash lowest. Ties go to the leftmost.
    """
    n_substrings = max(len(text) - width + 1, 0)
    padded = text + bytes(width + 8)
    prefixes = np.ndarray(n_substrings, "<u4", padded, strides=(1,))
    selected_starts = [np.empty(0, np.int64)]
    for offset in range(0, n_substrings, _POSITION_RANGE - choices + 1):
        keys = prefixes[offset : offset + _POSITION_RANGE] * (
            _HASH_MULTIPLIER << 8 * max(4 - width, 0)
        )
        keys &= 2**32 - _POSITION_RANGE
        keys |= np.arange(len(keys), dtype=np.uint32)
        minima = rolling_min(keys, choices)
        selected_starts.append(
            (minima.compress(change_mask(minima)) & _POSITION_RANGE - 1)
            + np.int64(offset)
        )
    starts = np.concatenate(selected_starts)
    starts = starts[change_mask(starts)]
    return compute_fingerprints(padded, starts, width), starts


def find_phrase_boundaries(text: bytes, radius: int) -> list[int]:
    """Return the offsets whose next four bytes hash lower than at any other within ``radius``.

    Boundaries are content-defined, so identical text is split identically, about every
    ``2 * radius + 1`` bytes.
    """
    hashes = (
        np.ndarray(max(len(text) - 3, 0), "<u4", text, strides=(1,)) * _HASH_MULTIPLIER
    )
    minima = rolling_min(hashes, radius)
    neighbour_min = np.minimum(minima[: -radius - 1], minima[radius + 1 :])
    return (np.flatnonzero(hashes[radius:-radius] < neighbour_min) + radius).tolist()


def _complement_ranges(
    ranges: list[tuple[int, int]], size: int
) -> list[tuple[int, int]]:
    """Return the parts of ``[0, size)`` not covered by the sorted, disjoint ``ranges``."""
    adjacent_pairs = pairwise([(0, 0), *ranges, (size, size)])
    return [(start, end) for (_, start), (end, _) in adjacent_pairs if start < end]


def _find_candidate_passages(
    texts: DataFrame, size: CorpusSize, length: int, workspace: Workspace
) -> DataFrame:
    """Return the passages around repeated minimizers as ``doc_id``, ``start`` and ``text``."""
    choices = min(length // 5 + 1, _POSITION_RANGE // 2)
    width = length - choices + 1

    def compute_anchors(batch: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        # Concatenating avoids many small calls and only adds a few minimizers near text boundaries.
        hashes, starts = compute_minimizers(b"".join(batch), width, choices)
        doc_offsets = np.cumsum([0, *map(len, batch)])
        doc_idx = np.repeat(
            np.arange(len(batch)), np.diff(starts.searchsorted(doc_offsets))
        )
        in_bounds = starts + width <= doc_offsets[doc_idx + 1]
        hashes = hashes[in_bounds]
        starts = starts[in_bounds]
        doc_idx = doc_idx[in_bounds]
        return (
            hashes,
            starts - doc_offsets[doc_idx],
            np.ones(len(starts), bool),
            doc_idx,
        )

    def extract_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, first_anchors, last_anchors in rows:
            for first, last in zip(first_anchors, last_anchors, strict=True):
                start = max(first - choices + 1, 0)
                yield doc_id, start, text[start : last + length]

    repeated_spans = find_repeated_spans(
        texts, size, compute_anchors, (choices + 1) / 2, gap=length + choices - 1
    )
    spans_by_doc = workspace.store(repeated_spans)
    schema = "doc_id bigint, start bigint, text binary"
    passages = workspace.store(
        map_rows(
            filter_by_ids(texts, spans_by_doc).join(spans_by_doc, "doc_id"),
            extract_passages,
            schema,
        )
    )
    workspace.release(spans_by_doc)
    return passages


def _split_off_long_repeats(
    passages: DataFrame, length: int, block_size: int, sorter: SuffixSorter
) -> tuple[DataFrame, DataFrame]:
    """Split passages into spans of previously seen phrases and a remainder of byte symbols.

    The remainder contains every substring not yet known to be a duplicate, so it overlaps those
    spans. The ``passages`` table is released.
    """
    workspace = sorter.work
    radius = max(length // 16, 1)

    def hash_phrases(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, start, text in rows:
            phrases = [
                text[low:high]
                for low, high in pairwise(find_phrase_boundaries(text, radius))
            ]
            if len(phrases) >= _MIN_REPEAT_PHRASES:
                hashes = hash_words(phrases) % (_PHRASE_SENTINEL - 1) + 1
                yield doc_id, start, hashes.tobytes() + _PHRASE_SENTINEL.to_bytes(
                    8, "little"
                )

    def split_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, start, text, run_starts, run_ends in rows:
            duplicate_ranges = []
            if run_starts:
                # Adjacent matches may have different sources, so a substring must fit within one.
                boundaries = find_phrase_boundaries(text, radius)
                match_starts = (
                    idx for run in map(range, run_starts, run_ends) for idx in run
                )
                duplicate_ranges = merge_ranges(
                    (
                        boundaries[idx],
                        boundaries[idx + _MIN_REPEAT_PHRASES] - length + 1,
                    )
                    for idx in match_starts
                )
                # Removing a shorter range would grow the remainder, as both sides need the overlap.
                duplicate_ranges = [
                    (low, high)
                    for low, high in duplicate_ranges
                    if high - low >= length
                ]
            for low, high in duplicate_ranges:
                yield doc_id, start + low, start + high + length - 1, None
            for low, high in _complement_ranges(
                duplicate_ranges, len(text) - length + 1
            ):
                symbols = text[low : high + length - 1].translate(_BYTE_SYMBOLS)
                yield doc_id, start + low, None, symbols + bytes([_BYTE_SENTINEL])

    key_schema = "doc_id bigint, start bigint"
    phrase_hashes = workspace.store(
        map_rows(passages, hash_phrases, f"{key_schema}, symbols binary")
    )
    # Phrase records are wider than byte records, so halve the block size.
    runs = later_runs(
        phrase_hashes,
        _PHRASE_SENTINEL + 1,
        _MIN_REPEAT_PHRASES,
        -(-block_size // 6) * 3,
        sorter,
    )
    runs_by_passage = runs.groupBy("doc_id", "start").agg(
        F.collect_list("low"), F.collect_list("high")
    )
    passages_with_runs = passages.join(runs_by_passage, ["doc_id", "start"], "left")
    segments = workspace.store(
        map_rows(
            passages_with_runs,
            split_passages,
            f"{key_schema}, end bigint, symbols binary",
        )
    )
    workspace.release(phrase_hashes)
    workspace.release(passages)
    return segments.filter("end IS NOT NULL").drop("symbols"), segments.filter(
        "end IS NULL"
    ).drop("end")
