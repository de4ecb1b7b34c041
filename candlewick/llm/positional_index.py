"""A persisted positional inverted index with batch phrase search built on DataFrame operations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import alias_columns
from candlewick.llm.corpus import ascii_lower, filter_by_ids, null_to_empty
from candlewick.llm.staging import (
    Workspace,
    broadcast_if_small,
    is_broadcastable,
    skew_safe_join,
)
from candlewick.operators.joins import salted_join

POSTINGS_SCHEMA = "term string, doc_id bigint, position int"
# Matches runs of ASCII characters other than digits and lowercase letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize(text: Column | str) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    return F.array_remove(
        F.split(ascii_lower(null_to_empty(text)), _SEPARATOR_PATTERN), ""
    )


class PositionalIndex:
    """Inverted index with one posting (term, document id, zero-based position) per corpus token.

    Postings are partitioned by document, as in large search engines: building needs no shuffle,
    and the posting list of a frequent term is spread across all partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(POSTINGS_SCHEMA).parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index the full ``text`` of each document in a new directory. ``doc_id`` must be unique."""
        tokens = F.posexplode(tokenize("text")).alias("position", "term")
        postings = docs.select(F.col("doc_id").cast("long"), tokens)
        writer = postings.write.option("parquet.dictionary.page.size", 8 * 2**20)
        writer.option("parquet.block.size", 32 * 2**20).parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each document with at least one word."""
        return self.postings.groupBy("doc_id").agg(F.count("*").alias("n_words"))

    def search(
        self, phrases: DataFrame, workspace: Workspace, slop: int = 0
    ) -> DataFrame:
        """Find all occurrences of ``phrases``, which has a unique ``phrase_id`` and ``terms``.

        A phrase is anchored on its rarest term and matches if every other term is within ``slop``
        positions of its expected position. Returns ``phrase_id``, ``doc_id``, ``start``, ``length``
        and ``drift``, the maximum such distance (0 for an exact match). The result is valid only
        while ``workspace`` is open.
        """
        terms = workspace.store(self._by_rarity(phrases))
        starts = workspace.store(self._intersect_rarest(terms, workspace, slop))
        shift = F.explode(F.sequence(F.lit(-slop), F.lit(slop))).alias("shift")
        expected = (
            skew_safe_join(starts, terms, "phrase_id", "doc_id")
            .select("*", shift)
            .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
        )
        vocabulary = broadcast_if_small(terms.select("term").distinct())
        candidate_postings = filter_by_ids(
            self.postings, starts.select("doc_id").distinct()
        )
        term_hits = expected.join(
            candidate_postings.join(vocabulary, "term"), ["doc_id", "position", "term"]
        )

        match_keys = ["phrase_id", "doc_id", "start", "length"]
        by_term = term_hits.groupBy(*match_keys, "offset").agg(
            F.min(F.abs("shift")).alias("drift")
        )
        matches = by_term.groupBy(*match_keys).agg(
            *alias_columns(found=F.count("*"), drift=F.max("drift"))
        )
        return matches.filter("found = length").drop("found")

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Explode phrases into one row per term, with its ``offset`` and ``rarity`` rank (1 is rarest)."""
        terms = phrases.select(
            "phrase_id",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        vocabulary = terms.select("term").distinct()
        postings = self.postings
        if is_broadcastable(vocabulary):
            postings = postings.join(F.broadcast(vocabulary), "term", "left_semi")
        term_counts = postings.groupBy("term").count()
        with_counts = salted_join(
            terms, term_counts, ["term"], salt=["phrase_id"], how="left"
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        return with_counts.withColumn(
            "rarity", F.row_number().over(rarity_window)
        ).drop("count")

    def _intersect_rarest(
        self, terms: DataFrame, workspace: Workspace, slop: int
    ) -> DataFrame:
        """Find candidate starts by intersecting the offset-adjusted postings of the two rarest terms."""
        start = (F.col("position") - F.col("offset")).alias("start")
        postings = skew_safe_join(
            self.postings, terms.filter("rarity <= 2"), "term", "doc_id"
        )
        postings = workspace.store(
            postings.select("phrase_id", "doc_id", start, "rarity", "length")
        )
        rarest = postings.filter("rarity = 1")
        slop_range = F.explode(F.sequence(F.col("start") - slop, F.col("start") + slop))
        second_rarest = postings.filter("rarity = 2").select(
            "phrase_id", "doc_id", F.col("start").alias("at")
        )
        matched = rarest.withColumn("at", slop_range).join(
            second_rarest, second_rarest.columns, "left_semi"
        )
        columns = ["phrase_id", "doc_id", "start"]
        return (
            matched.select(*columns)
            .union(rarest.filter("length = 1").select(*columns))
            .distinct()
        )
