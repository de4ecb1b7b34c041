"""Word-level exact substring deduplication across documents, using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains a full
block. Only those blocks are indexed, and every rolling n-gram of that length probes the index.
Each hit is then extended in both directions to the maximal exact repeat around it:

- If the block has one source, by comparing directly with the source's words.
- Otherwise against all sources at once, by comparing digests of the windows around each occurrence,
  because pairwise comparison of boilerplate would take quadratic time.
"""

from collections.abc import Iterator
from itertools import accumulate, takewhile
from operator import eq

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.anchors import (
    NO_SOURCE,
    CorpusSize,
    filter_seen_in_earlier_document,
    find_anchor_hits,
)
from candlewick.llm.arrays import (
    ranges_to_mask,
    mask_to_ranges,
    rolling_hashes,
    hash_words,
)
from candlewick.llm.corpus import filter_by_ids, to_utf8_texts
from candlewick.llm.staging import Workspace, materialize
from candlewick.llm.tasks import map_rows

_BYTES_PER_WORD = 6
# A source excerpt aligned to word ``start`` of the target ``doc_id``. ``seeds`` are the offsets of
# the anchor hits within the excerpt.
_EXCERPT_SCHEMA = "struct<start: bigint, seeds: array<bigint>, words: binary>"
_EVIDENCE_SCHEMA = f"doc_id bigint, excerpt {_EXCERPT_SCHEMA}, start array<bigint>, high array<bigint>, low array<int>"
_RESULT_SCHEMA = (
    "doc_id bigint, text binary, n_words bigint, n_removed bigint,"
    " spans array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. All windows are matched
    against the original input, and repeats confined to one document are kept. Returns ``doc_id``,
    ``text`` (the remaining words, joined by spaces), ``n_words``, ``n_removed`` and ``spans`` (the
    maximal removed word ranges).

    The output has one row per document from ``corpus.deduplicate_by_id``. Null text is treated as
    empty, and texts shorter than a window keep all their words. Among identical texts, the smallest
    id keeps its words. Texts are read in full, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = to_utf8_texts(docs)
    block_size = (window + 1) // 2

    def compute_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = rolling_hashes(hash_words(text.split()), block_size)
        positions = np.arange(len(hashes))
        return hashes, positions, positions % block_size == 0

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, starts, excerpts in rows:
            words = text.split()
            starts = np.array(starts or [], int)
            is_removed = ranges_to_mask(starts, starts + window, len(words))
            for excerpt in excerpts or []:
                for start, end in _find_maximal_repeats(words, **excerpt):
                    is_removed[start:end] |= end - start >= window
            spans = mask_to_ranges(is_removed)
            n_words = len(words)
            for start, end in reversed(spans):
                del words[start:end]
            yield doc_id, b" ".join(words), n_words, n_words - len(words), spans

    with Workspace(docs.sparkSession, "substring-dedup") as workspace:
        hits = workspace.store(
            find_anchor_hits(
                texts, CorpusSize.of(texts), compute_anchors, _BYTES_PER_WORD
            )
        )
        requests = workspace.store(_build_evidence_requests(hits))
        workspace.release(hits)
        evidence = workspace.store(
            _extract_evidence(texts, requests, window, block_size)
        )
        windows = evidence.select(
            "doc_id", F.inline(F.arrays_zip("start", "high", "low"))
        )
        duplicate_windows = filter_seen_in_earlier_document(
            windows, ["high", "low"]
        ).select("doc_id", "start")
        excerpts = evidence.filter("excerpt IS NOT NULL").select("doc_id", "excerpt")
        matches = duplicate_windows.unionByName(
            excerpts, allowMissingColumns=True
        ).repartition("doc_id")
        matches_by_doc = matches.groupBy("doc_id").agg(
            F.collect_list("start").alias("starts"),
            F.collect_list("excerpt").alias("excerpts"),
        )
        matches_by_doc = materialize(matches_by_doc, "repeated-passages")
    result = map_rows(
        texts.join(matches_by_doc, "doc_id", "left"), remove_spans, _RESULT_SCHEMA
    )
    return result.withColumn("text", F.col("text").cast("string"))


def _build_evidence_requests(hits: DataFrame) -> DataFrame:
    """Group hits by the document that must provide the evidence to verify them.

    ``unpaired`` lists the positions that need window digests. ``takers`` lists the hits in later
    documents that need an excerpt of this one.
    """
    is_unpaired = F.col("source_position") == NO_SOURCE
    diagonal = (F.col("position") - F.col("source_position")).alias("diagonal")
    requests = hits.filter(is_unpaired | (F.col("source_id") < F.col("doc_id"))).select(
        F.when(is_unpaired, F.col("doc_id"))
        .otherwise(F.col("source_id"))
        .alias("doc_id"),
        F.when(is_unpaired, F.col("position")).alias("unpaired"),
        F.when(~is_unpaired, F.array("doc_id", diagonal, "source_position")).alias(
            "takers"
        ),
    )
    agg_exprs = (F.collect_list(name).alias(name) for name in ("unpaired", "takers"))
    return requests.repartition("doc_id").groupBy("doc_id").agg(*agg_exprs)


def _extract_evidence(
    texts: DataFrame, requests: DataFrame, window: int, block_size: int
) -> DataFrame:
    lookback = window - block_size

    def emit_evidence(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, unpaired, paired_hits in rows:
            words = text.split()
            positions = np.array(unpaired, int)
            if unpaired and len(words) >= window:
                starts = np.flatnonzero(
                    ranges_to_mask(
                        positions - lookback, positions + 1, len(words) - window + 1
                    )
                )
                yield doc_id, None, starts, *_window_digests(
                    words, starts.tolist(), window
                )
            for target_id, diagonal, seeds in _chain_hits(paired_hits, window):
                start, end = max(seeds[0] - lookback, -diagonal, 0), seeds[-1] + window
                offsets = [seed - start for seed in seeds]
                yield target_id, (
                    start + diagonal,
                    offsets,
                    b" ".join(words[start:end]),
                ), *[None] * 3

    return map_rows(
        filter_by_ids(texts, requests).join(requests, "doc_id"),
        emit_evidence,
        _EVIDENCE_SCHEMA,
    )


def _window_digests(words: list[bytes], starts: list[int], window: int) -> tuple:
    """Return a 96-bit digest of each window, split into an int64 array and an int32 array."""
    joined = b" ".join(words)
    offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
    window_texts = (
        joined[offsets[start] : offsets[start + window] - 1] for start in starts
    )
    digests = b"".join(map(xxhash.xxh3_128_digest, window_texts))
    return (
        np.frombuffer(digests, "<i8")[::2].copy(),
        np.frombuffer(digests, "<i4")[2::4].copy(),
    )


def _chain_hits(
    hits: list[list[int]], max_gap: int
) -> list[tuple[int, int, list[int]]]:
    """Group nearby hits with the same target document and diagonal so they share an excerpt."""
    chains = []
    for target_id, diagonal, position in sorted(hits):
        if (
            chains
            and chains[-1][:2] == (target_id, diagonal)
            and position - chains[-1][2][-1] <= max_gap
        ):
            chains[-1][2].append(position)
        else:
            chains.append((target_id, diagonal, [position]))
    return chains


def _find_maximal_repeats(
    doc_words: list[bytes], start: int, seeds: list[int], words: bytes
) -> Iterator[tuple[int, int]]:
    """Extend each seed in both directions while the document's words match the excerpt."""
    source_words = words.split()
    is_match = list(map(eq, doc_words[start : start + len(source_words)], source_words))
    match_end = 0
    for seed in seeds:
        if seed >= match_end:
            match_start = seed - sum(takewhile(bool, reversed(is_match[:seed])))
            match_end = seed + sum(takewhile(bool, is_match[seed:]))
            yield start + match_start, start + match_end
