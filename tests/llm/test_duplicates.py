"""Tests for exact deduplication, near-duplicate detection and connected components."""

import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from candlewick.llm import queries, queries_sql
from candlewick.llm.arrays import mix64
from candlewick.llm.components import connected_components
from candlewick.llm.exact_dedup import ExactDedup, exact_duplicates
from candlewick.llm.near_dedup import fast_sketch, near_duplicates
from candlewick.llm.staging import Workspace
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.samples import make_edge_case_corpus, index_by_id, make_documents_df
from tests.support import crash_after


def test_connected_components_handles_chains_hubs_and_self_loops(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [*zip(nodes[:40], nodes[1:41]), *((nodes[50], node) for node in nodes[50:])]
    edges_df = spark.createDataFrame([*edges, *edges[:5], (None, 3)], "a int, b int")
    with Workspace(spark, "test") as workspace:
        actual = dict(connected_components(edges_df, workspace).collect())
    roots = brute_force.smallest_reachable(nodes, edges)
    assert actual == {node: root for node, root in roots.items() if node != root}


@pytest.mark.parametrize("size", [1, 9, 90, 9000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    shift, estimates = size // 9, []
    for trial in range(60):
        elements = mix64(
            np.arange(size + shift, dtype=np.uint64) + np.uint64(trial * 10**6 + 1)
        )
        left = fast_sketch(elements[:size], 336)
        right = fast_sketch(elements[shift:], 336)
        assert left.max() >> 32 < 2 * 336
        estimates.append(np.mean(left == right))
    similarity = (size - shift) / (size + shift)
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert np.std(estimates) <= 1.25 * np.sqrt(similarity * (1 - similarity) / 336)


@pytest.mark.parametrize(("width", "block_documents"), [(2, 4), (5, 512)])
def test_near_duplicates_match_brute_force_on_edge_cases(spark, width, block_documents):
    texts = make_edge_case_corpus() | {
        1000: "a b c d e f g h i",
        1001: "a b c d e f g h i j k",
        1002: "m n o p q r s t u",
        1003: "m n o p q r s t u v w x",
    }
    result = near_duplicates(
        make_documents_df(spark, texts), width, block_documents=block_documents
    )
    assert index_by_id(result) == brute_force.find_near_duplicates(texts, width)


def test_near_duplicate_query_matches_brute_force(spark, corpus_dir, corpus):
    assert index_by_id(
        queries.group_near_duplicates(spark, corpus_dir)
    ) == brute_force.find_near_duplicates(corpus, 2)


def test_exact_duplicates_ignore_only_ascii_case(spark):
    long_text = "Long text " * 100_000
    texts = {
        1: "Éa",
        2: "ÉA",
        3: "éa",
        4: None,
        5: "",
        6: long_text,
        7: long_text.upper(),
        8: long_text + ".",
    }
    assert index_by_id(exact_duplicates(make_documents_df(spark, texts))) == {
        1: (2, 2, False, sha256("Éa")),
        2: (2, 2, True, sha256("Éa")),
        3: (3, 1, True, sha256("éa")),
        4: (5, 2, False, sha256("")),
        5: (5, 2, True, sha256("")),
        6: (7, 2, False, sha256(long_text.lower())),
        7: (7, 2, True, sha256(long_text.lower())),
        8: (8, 1, True, sha256(long_text.lower() + ".")),
    }


def test_streaming_dedup_recovers_state_and_handles_hash_collisions(spark, tmp_path):
    source_dir = str(tmp_path / "new files")

    def append_and_run(rows):
        spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(
            source_dir, "append"
        )
        job = ExactDedup(
            spark, str(tmp_path / "job"), digest=lambda text: F.left(text, F.lit(1))
        )
        return job, job.follow(source_dir)

    append_and_run([(5, "apple"), (6, "avocado"), (7, "pear")])
    with crash_after(ExactDedup, "write_batch"), pytest.raises(StreamingQueryException):
        append_and_run([(1, "APPLE"), (9, "Avocado"), (7, "pear")])
    job, result = append_and_run([(8, "apricot"), (2, "apple")])
    assert index_by_id(result.select("doc_id", "keep_id", "group_size")) == {
        **dict.fromkeys([1, 2, 5], (5, 3)),
        **dict.fromkeys([6, 9], (9, 2)),
        7: (7, 1),
        8: (8, 1),
    }
    assert set(job.sightings.read().select("digest", "first_id").collect()) == {
        ("a", 5),
        ("p", 7),
    }


def test_exact_duplicate_query_matches_sql_on_remote_storage(spark, corpus_dir, sql):
    result = queries.group_exact_duplicates(
        spark, f"viewfs://shared/disk{corpus_dir}"
    ).collect()
    assert sorted(result) == sorted(sql(queries_sql.EXACT_DUPLICATE_GROUPS_SQL))


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, {})).isEmpty()
