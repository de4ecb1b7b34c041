"""Pipeline from raw documents to token ids: four filter stages followed by tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``. Filters return the retained rows with all
columns unchanged, regardless of column names. Every filter drops rows with a null ``doc_id`` and
deduplicates by ``doc_id``, keeping the lexicographically greatest text. Texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import bpe, language
from candlewick.llm.corpus import deduplicate_by_id, read_table, exclude_by_ids
from candlewick.llm.decontamination import measure_contamination
from candlewick.llm.exact_dedup import exact_duplicates
from candlewick.llm.near_dedup import near_duplicates
from candlewick.llm.queries import load_default_vocabulary
from candlewick.llm.staging import Workspace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in ``lang``."""
    docs = deduplicate_by_id(docs)
    rejected = language.identify_languages(docs, language.fit(docs)).filter("rejected")
    return exclude_by_ids(docs, materialize(rejected, "rejected-languages"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the largest id. Null is treated as empty."""
    docs = deduplicate_by_id(docs)
    return exclude_by_ids(
        docs, materialize(exact_duplicates(docs).filter("NOT kept"), "dropped-copies")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Texts with no words are kept.
    """
    docs = deduplicate_by_id(docs)
    return exclude_by_ids(docs, near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null texts are kept."""
    docs = deduplicate_by_id(docs)
    report = measure_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_by_ids(docs, report.filter("contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` and whether they round-trip. Null texts have no tokens."""
    tokens = bpe.encode_and_verify(docs, load_default_vocabulary())
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet."""
    *filters, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark, "pipeline") as workspace:
        for stage_index, (_, stage) in enumerate(filters):
            previous, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            if stage_index:
                workspace.release(previous)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
