"""Tests for the corpus pipeline, from raw documents to token IDs."""

import random

import corpus_pipeline
from candlewick.llm.corpus import SCHEMAS
from candlewick.llm.staging import materialize
from tests.llm import brute_force
from tests.llm.samples import make_random_text, with_conflicting_columns


def test_each_stage_drops_expected_edge_case_rows(spark, tmp_path, vocabulary_path):
    # The documents and the benchmark item are synthetic.
    rng = random.Random(0)
    clean_text, duplicate_text, benchmark_text, long_text = (
        make_random_text(rng, n_words) for n_words in (80, 200, 30, 20_000)
    )
    texts = [
        clean_text,
        duplicate_text,
        duplicate_text.upper(),
        f"{duplicate_text} end",
        benchmark_text,
        long_text,
        "12345",
        "",
        None,
    ]
    rows = [(n, text, "xx" if n else None, None, None) for n, text in enumerate(texts)]
    rows += [rows[0], (None, clean_text, "xx", None, None)]
    docs_df = materialize(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS["documents"])),
        "test",
    )
    benchmark_df = spark.createDataFrame([(1, benchmark_text)], SCHEMAS["benchmark"])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [{6, 7, 8}, {1, 7}, {2, 3}, {4}], strict=True
    ):
        filtered_df = stage(spark, docs_df, str(tmp_path))
        assert filtered_df.schema == docs_df.schema
        assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
            set(range(9)) - dropped_ids
        )
    assert [row.round_trips for row in encode(spark, docs_df, "").collect()] == [
        True
    ] * len(rows)


def test_empty_input_returns_no_rows(spark, tmp_path, vocabulary_path):
    for name in ("documents", "benchmark"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_matches_brute_force(spark, corpus_dir, vocabulary_path, sql):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    known_language_df = corpus_pipeline.keep_known_languages(spark, docs_df, corpus_dir)
    texts = dict(sorted(known_language_df.select("doc_id", "text").collect()))
    assert len(texts) >= 0.98 * docs_df.count()
    max_id_by_text = {
        brute_force.ascii_lower(text): doc_id for doc_id, text in texts.items()
    }
    texts = {doc_id: texts[doc_id] for doc_id in max_id_by_text.values()}
    texts = {
        n: texts[n]
        for n, (*_, is_kept) in brute_force.find_near_duplicates(texts, 5).items()
        if is_kept
    }
    contamination = brute_force.find_contamination(texts, sql("FROM benchmark"))

    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        n for n in texts if not contamination[n][-1]
    )
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
