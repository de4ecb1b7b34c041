"""Detect training documents that contain benchmark passages, using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import with_pushdown_barrier, alias_columns
from candlewick.llm.corpus import deduplicate_by_id
from candlewick.llm.positional_index import PositionalIndex, tokenize
from candlewick.llm.staging import Workspace, skew_safe_join, materialize
from candlewick.operators.joins import union_by_name


def build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return ``item_id``, ``phrase_id`` and ``terms`` for each sliding window of words (n-gram).

    A non-empty item with fewer than ``window_size`` words produces a single window.
    """
    items = benchmark.select("item_id", with_pushdown_barrier(words=tokenize("text")))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
    )
    terms = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_size))
    )
    windows = items.filter(F.size("words") > 0).select("item_id", terms.alias("terms"))
    return windows.withColumn("phrase_id", F.unhex(F.md5(F.array_join("terms", " "))))


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    threshold_percent: int = 5,
    slop: int = 1,
) -> DataFrame:
    """Measure each document's overlap with ``window_size``-word windows of ``benchmark`` items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact match of a window),
    ``item_ids`` (sorted ids of the items with an exact match), ``contaminated`` (``n_hit`` is
    nonzero and at least ``threshold_percent`` of ``n_words``) and, for review, ``near_item_ids``:
    the items that match only when words may be up to ``slop`` positions out of place.

    There is one row per document after ``corpus.deduplicate_by_id``. Null texts have no words, and
    items without words match nothing. Duplicate items count once. An item with a null id counts
    towards ``n_hit`` but is not listed. Other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        index = PositionalIndex.build(docs, workspace.new_path())
        windows = workspace.store(
            build_benchmark_windows(benchmark, window_size).distinct()
        )
        phrases = workspace.store(windows.select("phrase_id", "terms").distinct())
        matches = workspace.store(index.search(phrases, workspace, slop))

        is_exact = F.col("drift") == 0
        start = F.col("start")
        position = F.explode(F.sequence(start, start + F.col("length") - 1)).alias(
            "position"
        )
        hit_positions = matches.filter(is_exact).select("doc_id", position)
        phrase_items = windows.select("phrase_id", "item_id")
        matched_items = skew_safe_join(
            matches, phrase_items, "phrase_id", "doc_id"
        ).select(
            "doc_id", "item_id", F.when(is_exact, F.col("item_id")).alias("exact_id")
        )
        combined = union_by_name(
            [docs.select("doc_id"), index.lengths(), hit_positions, matched_items]
        )
        report = combined.groupBy("doc_id").agg(
            *alias_columns(
                n_words=F.coalesce(F.max("n_words"), F.lit(0)),
                n_hit=F.size(F.collect_set("position")).cast("long"),
                item_ids=F.sort_array(F.collect_set("exact_id")),
                matched_ids=F.sort_array(F.collect_set("item_id")),
            )
        )
        report = materialize(report, "contamination")
    n_hit = F.col("n_hit")
    return report.withColumns(
        {
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= threshold_percent * F.col("n_words")),
            "near_item_ids": F.array_except("matched_ids", "item_ids"),
        }
    ).drop("matched_ids")
