"""Streaming exact deduplication of document files, with no watermark or time limit on duplicates.

Spark keeps one state row per digest in RocksDB and never expires it. The row holds the id of the
first document with that digest and its locator (file path and row index); texts are not stored in
state. When a digest recurs, both texts are fetched by locator and compared in full, so hash
collisions cannot produce false duplicates.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.columns import alias_columns
from candlewick.llm.corpus import ascii_lower, deduplicate_by_id, null_to_empty
from candlewick.llm.staging import (
    Workspace,
    broadcast_if_small,
    skew_safe_join,
    materialize,
)
from candlewick.operators.joins import salted_join, union_by_name
from candlewick.session import changed_settings
from candlewick.sources.scratch import new_scratch_path
from candlewick.sources.store import Table
from candlewick.sources.tables import stream_parquet
from candlewick.streaming.base import StreamJob

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
# ``other_text`` is set only on a hash collision: the text differs from the first with its digest.
_OCCURRENCE_SCHEMA = "doc_id bigint, digest string, first_id bigint, other_text string"
_LOCATOR_COLUMNS = ["file", "row"]

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise RocksDB preallocates megabytes of disk per partition, even for very little state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest function."""
    return F.sha2(text, 256)


def _with_locator(scan_df: DataFrame) -> DataFrame:
    """Select documents from a Parquet scan with their file path and row index, dropping null ids."""
    locator = alias_columns(
        file=F.col("_metadata.file_path"), row=F.col("_metadata.row_index")
    )
    return scan_df.select("doc_id", "text", *locator).filter(
        F.col("doc_id").isNotNull()
    )


class ExactDedup(StreamJob):
    """Streaming job that groups the documents of an append-only Parquet directory by normalised text.

    Input files must not be moved or modified. Null text is treated as empty. Rows with a null id
    are dropped, a redelivered document counts once, and other columns are ignored. An id delivered
    with different texts belongs to the group of each text.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        normalise: Callable[[Column], Column] = ascii_lower,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(spark, output)
        self._text = normalise(null_to_empty("text"))
        self._digest = digest(self._text)
        self.sightings = Table(spark, self.path("sightings"), _OCCURRENCE_SCHEMA)

    def follow(self, path: str) -> DataFrame:
        """Process any new files at ``path`` and return the current result."""
        return self.catch_up(stream_parquet(self.spark, path, _DOCUMENT_SCHEMA))

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        with changed_settings(self.spark, _ROCKSDB_STATE_CONF):
            return super().start(stream, every)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union each micro-batch's incoming rows with the state row (``first``) of each digest.

        Duplicates are partially aggregated within each task, so even a very large group sends only
        a few rows to the state store.
        """
        incoming = _with_locator(stream).select(
            self._digest.alias("digest"), "doc_id", *_LOCATOR_COLUMNS
        )
        timestamped = incoming.withColumn("batch_time", F.current_timestamp())
        first_seen = F.min(F.struct("batch_time", "doc_id", *_LOCATOR_COLUMNS)).alias(
            "first"
        )
        return union_by_name([incoming, timestamped.groupBy("digest").agg(first_seen)])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(batch_df.sparkSession, "exact-dedup") as workspace:
            batch_df = workspace.store(batch_df)
            state = batch_df.filter(F.col("first").isNotNull()).select(
                "digest", "first"
            )
            incoming = batch_df.filter(F.col("first").isNull()).drop("first")
            joined = workspace.store(
                salted_join(incoming, state, ["digest"], salt=_LOCATOR_COLUMNS)
            )
            is_first = F.struct(*_LOCATOR_COLUMNS) == F.struct(
                "first.file", "first.row"
            )
            new_docs = joined.filter(is_first).select(
                "doc_id", "digest", F.col("doc_id").alias("first_id")
            )
            self.sightings.append(
                union_by_name(
                    [new_docs, self._checked(joined.filter(~is_first), workspace)]
                ),
                batch_id,
            )

    def _checked(self, matches: DataFrame, workspace: Workspace) -> DataFrame:
        """Verify digest matches by comparing each text with the first occurrence recorded in state."""
        first_locators = matches.select(
            "digest", "first.doc_id", "first.file", "first.row"
        ).distinct()
        locators = workspace.store(
            union_by_name(
                [
                    matches.drop("first"),
                    first_locators.withColumn("is_first", F.lit(True)),
                ]
            )
        )
        paths = [
            unquote(row.file) for row in locators.select("file").distinct().collect()
        ]
        if not paths:
            return matches.select("doc_id", "digest")
        texts = _with_locator(
            workspace.spark.read.schema(_DOCUMENT_SCHEMA).parquet(*paths)
        ).drop("doc_id")
        fetched = texts.join(broadcast_if_small(locators), _LOCATOR_COLUMNS).withColumn(
            "text", self._text
        )
        fetched = workspace.store(fetched)
        if fetched.count() != locators.count():
            raise OSError("some documents are no longer where they were first read")
        originals = fetched.filter("is_first").select(
            "digest", *alias_columns(first_id=F.col("doc_id"), first_text=F.col("text"))
        )
        pairs = salted_join(
            fetched.filter("is_first IS NULL"), originals, ["digest"], _LOCATOR_COLUMNS
        )
        other_text = F.nullif("text", "first_text").alias("other_text")
        return pairs.select("doc_id", "digest", "first_id", other_text)

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id`` (the group's max id), ``group_size``, ``kept``, ``digest``."""
        group_key = F.concat_ws(" ", "digest", "other_text").alias("group")
        members = self.sightings.read().select("doc_id", "digest", group_key).distinct()
        groups = members.groupBy("group").agg(
            *alias_columns(keep_id=F.max("doc_id"), group_size=F.count("*"))
        )
        duplicate_groups = materialize(groups.filter("group_size > 1"), "exact-copies")
        keep_id = F.coalesce("keep_id", "doc_id")
        return skew_safe_join(
            members, duplicate_groups, "group", "doc_id", "left"
        ).select(
            "doc_id",
            *alias_columns(
                keep_id=keep_id,
                group_size=F.coalesce("group_size", F.lit(1)),
                kept=keep_id == F.col("doc_id"),
            ),
            "digest",
        )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run ``ExactDedup`` on a DataFrame, with one row per document of ``corpus.deduplicate_by_id``.

    The texts are staged in temporary files for the duration of the call so that they have locators.
    """
    spark = docs.sparkSession
    # The state is used for a single run, so executors need not keep it loaded afterwards.
    unload_on_commit = changed_settings(
        spark, {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
    )
    with Workspace(spark, "exact-dedup-input") as workspace, unload_on_commit:
        path = workspace.new_path()
        deduplicate_by_id(
            docs.select(F.col("doc_id").cast("long"), "text")
        ).write.parquet(path)
        return ExactDedup(spark, new_scratch_path(spark, "exact-dedup")).follow(path)
