"""Tests for substring and passage deduplication against brute-force reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlewick.llm import anchors, queries, suffix_dedup
from candlewick.llm.arrays import (
    RecordCodec,
    merge_ranges,
    mask_to_ranges,
    radix_argsort,
)
from candlewick.llm.staging import Workspace
from candlewick.llm.substring_dedup import remove_repeated_passages
from candlewick.llm.suffix_array import BLOCK_SCHEMA, Shape, SuffixSorter
from candlewick.llm.suffix_dedup import (
    compute_minimizers,
    find_phrase_boundaries,
    remove_repeated_strings,
)
from candlewick.llm.suffix_repeats import later_runs
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    make_edge_case_corpus,
    index_by_id,
    make_documents_df,
    make_random_text,
)

ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 2**63 - 1), st.integers(0, 70_000))
)


@given(ROWS)
def test_wide_rows_sort_stably_and_round_trip_through_codec(rows):
    columns = list(np.array(rows, np.int64).reshape(-1, 3).T)
    assert radix_argsort(columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )
    codec = RecordCodec(4, 2**63, 70_001)
    unpacked = codec.unpack(payload for _, payload in codec.route(columns[0], *columns))
    assert list(zip(*unpacked, strict=True)) == sorted(rows, key=lambda row: row[0])


@given(st.text("ab", max_size=80), st.integers(1, 12), st.integers(1, 6))
def test_every_repeated_substring_contains_a_repeated_minimizer(
    text, kmer_size, window_size
):
    hashes, starts = compute_minimizers(text.encode(), kmer_size, window_size)
    repeated_starts = starts[np.equal.outer(hashes, hashes).sum(axis=1) > 1]
    length = kmer_size + window_size - 1
    substrings = [text[pos : pos + length] for pos in range(len(text) - length + 1)]
    for pos, substring in enumerate(substrings):
        assert substrings.count(substring) == 1 or any(
            pos <= start < pos + window_size for start in repeated_starts
        )


def test_minimizers_of_long_text_are_shift_invariant():
    text = random.Random(5).randbytes(200_000)
    _, starts = compute_minimizers(text, 80, 21)
    _, shifted_starts = compute_minimizers(text[1000:], 80, 21)
    assert set(np.diff(starts)) <= set(range(1, 22))
    assert (
        starts[starts > 1021].tolist()
        == (shifted_starts[shifted_starts > 21] + 1000).tolist()
    )


@given(st.binary(max_size=30), st.binary(max_size=120), st.integers(1, 6))
def test_phrase_boundaries_are_preserved_in_any_context(context, text, radius):
    boundaries = find_phrase_boundaries(context + text + context, radius)
    assert {
        len(context) + boundary for boundary in find_phrase_boundaries(text, radius)
    } <= set(boundaries)
    assert all(np.diff(boundaries) > radius)


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_merge_ranges_preserves_coverage(ranges):
    mask = [any(start <= pos < end for start, end in ranges) for pos in range(30)]
    assert merge_ranges(ranges) == mask_to_ranges(np.array(mask))


@pytest.mark.parametrize(("length", "depth"), [(2400, 12), (241, 36), (239, 9)])
def test_suffixes_are_sorted_across_blocks_and_waves(spark, length, depth):
    rng = random.Random(length)
    text = bytes(rng.choices([1, 2, 3], [16, 2, 1], k=length - 70)) + b"\1" * 70
    shape = Shape.of(length, bound=4, block_size=60)
    padded = text + bytes(80)
    rows = [(n, padded[60 * n : 60 * n + 80], None) for n in range(shape.blocks)]
    with Workspace(spark, "test") as workspace:
        result_df = SuffixSorter(workspace, wave_bytes=6 * length).scan(
            workspace.store(spark.createDataFrame(rows, BLOCK_SCHEMA)),
            shape,
            depth,
            label=lambda _, offsets: (offsets, offsets),
            visit=lambda positions, _: [(positions,)],
            schema="positions array<bigint>",
        )
        chunks = [row.positions for row in result_df.collect()]
    assert len(chunks) > 1 and max(map(len, chunks)) < length / 2
    assert sorted(sum(chunks, [])) == list(range(length))
    prefixes = [[text[pos : pos + depth] for pos in chunk] for chunk in chunks]
    merged_prefixes = sum(sorted(prefixes, key=lambda chunk: (chunk[0], chunk[-1])), [])
    assert merged_prefixes == sorted(merged_prefixes)


def test_substring_dedup_matches_brute_force_on_edge_cases(spark):
    texts = make_edge_case_corpus()
    result_df = remove_repeated_strings(
        make_documents_df(spark, texts), block_size=9000
    )
    assert index_by_id(result_df) == brute_force.without_repeated_strings(texts, 100)


def test_long_repeats_skip_byte_level_sort_and_keep_exact_boundaries(
    spark, monkeypatch
):
    rng, sort_input_sizes = random.Random(4), []
    a, b, c, d = (make_random_text(rng, 300) for _ in range(4))
    texts = {1: a + b, 2: c + d, 3: a + d, 4: f"{a}é{b}", 5: c * 3}
    # This substring first occurs in document 3, where it spans two repeats from different sources.
    texts[6] = a[-50:] + d[:50]

    def later_runs_spy(passages_df, *args):
        sort_input_sizes.append(
            passages_df.selectExpr("sum(length(symbols))").first()[0]
        )
        return later_runs(passages_df, *args)

    monkeypatch.setattr(suffix_dedup, "later_runs", later_runs_spy)
    result = index_by_id(
        remove_repeated_strings(make_documents_df(spark, texts), block_size=600)
    )
    assert result == brute_force.without_repeated_strings(texts, 100)
    assert result[6][0] == b""
    assert sort_input_sizes[-1] < sum(map(len, texts.values())) / 2


def test_substring_dedup_matches_brute_force_on_short_binary_alphabet_texts(spark):
    rng = random.Random(1)
    texts = {n: "".join(rng.choices("ab", k=rng.randrange(60))) for n in range(60)}
    result_df = remove_repeated_strings(
        make_documents_df(spark, texts), length=9, block_size=150
    )
    assert index_by_id(result_df) == brute_force.without_repeated_strings(texts, 9)


def test_passage_dedup_matches_brute_force_on_edge_cases(spark):
    texts = make_edge_case_corpus()
    result_df = remove_repeated_passages(make_documents_df(spark, texts))
    assert index_by_id(result_df) == brute_force.without_repeated_passages(texts, 50)


def test_passage_dedup_removes_full_windows_at_any_offset_and_keeps_shorter_repeats(
    spark,
):
    rng, texts = random.Random(2), {}
    for offset in range(26):
        for length in (49, 50):
            passage = make_random_text(rng, length)
            doc_id = 1000 * length + 2 * offset
            texts[doc_id] = f"{make_random_text(rng, offset)} {passage} first"
            texts[doc_id + 1] = (
                f"{make_random_text(rng, rng.randrange(30))} x {passage} second"
            )
    result = index_by_id(remove_repeated_passages(make_documents_df(spark, texts)))
    assert result == brute_force.without_repeated_passages(texts, 50)
    assert sum(n_removed for _, _, n_removed, _ in result.values()) == 26 * 50


def test_anchor_bucket_overflow_does_not_drop_matches(spark, monkeypatch):
    monkeypatch.setattr(anchors, "BUCKET_ANCHORS", 10)
    rng = random.Random(3)
    texts = {
        n: make_random_text(rng, rng.randrange(40), vocabulary=4) for n in range(120)
    }
    result_df = remove_repeated_passages(make_documents_df(spark, texts), window=5)
    assert index_by_id(result_df) == brute_force.without_repeated_passages(texts, 5)


@pytest.mark.parametrize(
    "operator", [remove_repeated_strings, remove_repeated_passages]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, {})).isEmpty()


def test_substring_query_digests_match_brute_force(spark, corpus_dir, corpus):
    expected = brute_force.without_repeated_strings(corpus, 100)
    assert index_by_id(queries.remove_duplicate_substrings(spark, corpus_dir)) == {
        doc_id: (size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, (deduped, size, spans) in expected.items()
    }


def test_passage_query_digests_match_brute_force(spark, corpus_dir, corpus):
    expected = brute_force.without_repeated_passages(corpus, 50)
    assert index_by_id(queries.remove_duplicate_passages(spark, corpus_dir)) == {
        doc_id: (size, n_removed, sha256(deduped))
        for doc_id, (deduped, size, n_removed, _) in expected.items()
    }
