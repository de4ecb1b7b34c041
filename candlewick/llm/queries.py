"""Queries that run each text operator on a full table in a data directory and hash its output."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import alias_columns, collect_sorted_structs
from candlewick.llm import bpe, chat, language
from candlewick.llm.corpus import null_to_empty, read_table
from candlewick.llm.decontamination import measure_contamination
from candlewick.llm.exact_dedup import ExactDedup
from candlewick.llm.near_dedup import near_duplicates
from candlewick.llm.sharding import shuffle_into_shards
from candlewick.llm.staging import create_literal_df
from candlewick.llm.substring_dedup import remove_repeated_passages
from candlewick.llm.suffix_dedup import remove_repeated_strings
from candlewick.llm.tasks import with_mapped_column
from candlewick.llm.url_filter import RULES_SCHEMA, filter_urls
from candlewick.sources.scratch import new_scratch_path
from candlewick.sources.tables import get_table_path

VOCABULARY_FILE = "byte_bpe_50k.json"

# Default URL rules, as (host, path prefix, action).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.load(os.path.join(directory, VOCABULARY_FILE))


def remove_duplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings from each document and summarise the result."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=F.col("n_bytes") - F.length("kept"),
            n_spans=F.size("spans").cast("long"),
            kept_sha256=F.sha2("kept", 256),
        ),
    )


def remove_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in earlier documents and summarise the result."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a word-bigram Jaccard similarity of at least 0.8, keeping the smallest id."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def url_filter_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the rules matching its URL or its aliases."""
    rules = create_literal_df(spark, URL_RULES, RULES_SCHEMA)
    return filter_urls(read_table(spark, data_dir, "pages"), rules).drop("url")


def example_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash each one's turns and trainable text."""
    examples = chat.expand_examples(turns, keep_unanswered=True)
    parsed = examples.select(
        "conv_id",
        "n_turns",
        *alias_columns(
            turns=F.when(F.col("is_last"), chat.parse_turns(F.col("text"))),
            reply=chat.extract_trainable_text(),
            chars=F.length("text"),
        ),
    )
    conversations = parsed.groupBy("conv_id").agg(
        *alias_columns(
            turns=F.first("turns", ignorenulls=True),
            replies=F.array_join(
                collect_sorted_structs("n_turns", "reply")["reply"], ""
            ),
            formatted_chars=F.sum("chars"),
        )
    )
    serialised_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return conversations.select(
        "conv_id",
        *alias_columns(
            n_turns=F.size("turns").cast("long"),
            turns_sha256=F.sha2(F.array_join(serialised_turns, ""), 256),
            loss_chars=F.length("replies").cast("long"),
            loss_sha256=F.sha2("replies", 256),
        ),
        "formatted_chars",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark, and which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=F.size("item_ids").cast("long"),
            items_sha256=F.sha2(item_ids_csv, 256),
        ),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Shuffle all documents into shards whose row counts differ by at most one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = null_to_empty("text").cast("binary")
    return shuffle_into_shards(docs, num_shards, key=["doc_id"]).select(
        "doc_id",
        *alias_columns(
            size=F.length(text_bytes).cast("long") + 1,
            text_crc32=F.crc32(text_bytes),
            law=F.lit("rows"),
        ),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _ids_sha256(lists: pa.Array) -> pa.Array:
    packed = (ids.values.to_numpy().astype("<u4") for ids in lists)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string())


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash both the token ids and the decoded text."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    decoded = bpe.decode(encoded, vocabulary)
    return with_mapped_column(
        decoded, "token_ids", _ids_sha256, "ids_sha256 string"
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on about 75% of the documents and predict on all of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = language.identify_languages(
        docs, language.fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def group_exact_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case and keeping the largest id."""
    job = ExactDedup(spark, output or new_scratch_path(spark, "exact-dedup"))
    return job.follow(get_table_path(data_dir, "documents")).withColumnRenamed(
        "digest", "text_sha256"
    )
