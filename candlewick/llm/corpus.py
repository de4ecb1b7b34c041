"""Shared helpers for the text operators: input tables, document id handling and case folding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.staging import broadcast_if_small
from candlewick.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named text table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster, but is only equivalent for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping all columns.

    Rows with a null id are dropped. Among rows that share an id, the one with the lexicographically
    greatest text is kept. Texts are shuffled only if there are duplicate ids.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_text_row = F.max_by(F.struct("*"), null_to_empty("text")).alias("row")
    return docs.groupBy("doc_id").agg(max_text_row).select("row.*")


def to_utf8_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` as bytes after ``deduplicate_by_id``; null text is empty."""
    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return deduplicate_by_id(texts).withColumn("text", F.col("text").cast("binary"))


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids``. Note that ``ids`` is evaluated twice."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in ``ids``. Note that ``ids`` is evaluated twice."""
    excluded_ids = broadcast_if_small(ids.select(F.col("doc_id").alias("unwanted_id")))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["unwanted_id"], "left_anti"
    )
